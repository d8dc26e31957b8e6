"""Allow or block URLs by rules and, where no rule fits, by a trained classifier."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)

#: Hosts and paths as people label them for a text corpus: gambling, adult, advertising, spam and piracy
#: against ordinary sites. All are invented.
LABELLED_URLS = {
    "block": """
        bestcasino.example/slots/play  royal-casino-bonus.example/en/signup  www.casinonight.example/jackpot  m.slotspins.example/fr/12
        online-poker-room.example/tables  pokerstack.example/de/bonus  bet-on-sports.example/odds  www.betmaster.example/en/live
        quickbets.example/free-bet  sportbetting.example/es/77  luckyjackpot.example/win-big  winprizes.example/claim
        roulette-wins.example/en/3  lottery-winner.example/claim-now  xxxvideos.example/watch  www.adult-cams.example/live
        hotsexchat.example/en/rooms  m.pornclips.example/fr/9  sexy-dating.example/join  nude-photos.example/gallery
        adserver.example/click?id  ads.bannerads.example/en/track  www.ad-tracker.example/pixel  trackclicks.example/redirect
        popup-ads.example/go  doubletrack.example/ads/1  affiliate-clicks.example/offer  spamlinks.example/en/5
        blog.spammer.example/post/1  seo-spam.example/backlinks  link-farm.example/es/31  buybacklinks.example/cheap
        contentfarm.example/en/900  cheap-pills.example/order  viagra-pharmacy.example/buy  www.cheappharma.example/de/pills
        free-downloads-crack.example/keygen  warez.example/serial  torrent-movies.example/free  freemovies-stream.example/en/8
        get-rich-quick.example/money  fast-loans.example/payday  free-iphone.example/winner  crypto-doubler.example/earn
        m.casinoclub.example/it/4  freespins.example/en/1  win-cash.example/now  malware-download.example/setup.exe""".split(),
    "allow": """
        daily-news.example/en/politics/12  www.cityherald.example/fr/article/8  m.morningpost.example/de/sport  nachrichten.example/de/2
        university.example/research/papers  www.physics-institute.example/en/people  library.example/catalogue/99  school.example/es/calendar
        blog.gardenlife.example/en/roses  blog.anna.example/2021/05/trip  travel-notes.example/fr/paris  recipes.example/soup/onion
        www.kitchentable.example/en/bread  museum.example/exhibitions  theatre.example/de/spielplan  history-society.example/en/4
        docs.python-tools.example/api/index.html  www.openmaps.example/help  forum.linuxusers.example/thread/81  wiki.mathematics.example/en/Group
        hospital.example/en/visitors  health-advice.example/flu  www.ministry.example/es/forms  townhall.example/minutes/2019
        m.weather.example/en/today  trains.example/fr/timetable  www.northstation.example/de/7.html  birdwatching.example/en/61
        thornton.example/en/318  www.therese.example/es/52  m.whitman.example/fr/740  blog.shelton.example/de/11.html
        stationers.example/en/20  rothman.example/en/615  blog.thatcher.example/es/9  www.bolton-engines.example/en/products
        hiking-trails.example/map  chess-club.example/results  astronomy.example/en/planets  www.farmers-market.example/saturday
        m.orchestra.example/en/concerts  letters.example/archive/1911  bookshop.example/new-titles  www.carpentry.example/joints
        language-course.example/es/lesson/3  parish.example/en/2  www.harbour.example/tides  m.allotment.example/fr/6""".split(),
}
USUAL_PREFIXES = ("", "www.", "m.", "blog.")
USUAL_PATHS = ("/", "/en/1", "/de/25", "/es/340", "/fr/687", "/en/92.html")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _by_rule(rules: Sequence[Rule], value) -> Column:
    """``value`` of the longest rule that fits host and path, else null."""
    fitting = [
        F.when(F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{rule.host}")) & F.startswith("path", F.lit(rule.path)), F.lit(value(rule)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def with_usual_forms(urls: Sequence[str]) -> list[str]:
    """The URLs, and their hosts with usual prefixes and paths, which then speak for neither verdict."""
    hosts = {re.sub(r"^(www|m|blog)\.|/.*", "", url) for url in urls}
    return [*urls, *(prefix + host + path for host in sorted(hosts) for prefix in USUAL_PREFIXES for path in USUAL_PATHS)]


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, least_score: float = 0.7) -> DataFrame:
    """Judge each ``url`` by the longest fitting rule, else by logistic regression.

    The classifier sees hashed character 3- to 5-grams of host and path. It learns from the small
    table ``labelled`` (``url``, ``verdict``), by default :data:`LABELLED_URLS`, and blocks from a chance of
    ``least_score`` on, so that hosts it can't place are allowed. If the table has one verdict or none, all
    other URLs get that one, or are allowed.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    rule, or null) and ``verdict``. URLs without host and path (null, or without ``://``) have nothing to
    learn from and are allowed. An empty table gives an empty result. Repeated rows are judged alike;
    other columns are ignored.
    """

    def prepared(rows: DataFrame, *kept: str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        rows = rows.select(*kept, host.alias("host"), path.alias("path")).withColumn("address", F.concat(F.lit("^"), "host", "path", F.lit("$")))
        grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length("address") - n + 1, F.lit(1))), lambda i, n=n: F.substring("address", i, n)) for n in GRAMS]
        return rows.withColumn("grams", F.concat(*grams))

    judged = prepared(pages, "page_id").withColumn("rule", _by_rule(rules, lambda rule: rule.name)).withColumn("ruled", _by_rule(rules, lambda rule: rule.verdict))
    if labelled is None:
        rows = [(f"http://{url}", verdict) for verdict, urls in LABELLED_URLS.items() for url in with_usual_forms(urls)]
        labelled = pages.sparkSession.createDataFrame(rows, "url string, verdict string")
    known = prepared(labelled, F.col("verdict").alias("ruled")).cache()
    verdicts = [row.ruled for row in known.select("ruled").distinct().collect()]
    if len(verdicts) < 2:
        by_model = judged.withColumn("score", F.lit(float(verdicts == ["block"])))
    else:
        model = Pipeline(stages=[HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 16, binary=True), LogisticRegression(maxIter=50, regParam=0.01)])
        by_model = model.fit(known.select("grams", (F.col("ruled") == "block").cast("double").alias("label"))).transform(judged).withColumn("score", vector_to_array("probability")[1])
    known.unpersist()
    verdict = F.coalesce("ruled", F.when((F.col("score") >= least_score) & (F.length("address") > 2), "block").otherwise("allow"))
    return by_model.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
