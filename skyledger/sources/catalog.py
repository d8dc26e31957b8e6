"""The nested aircraft catalogue: documents of manufacturer -> model -> attributes.

Each document body is a JSON object keyed by manufacturer, then by model, with
the attributes ``max_seats``, ``max_weight``, ``max_distance`` and
``engine_type``. Parsing is done by Spark's JSON reader level by level, keeping
each value's JSON text, so a quoted ``"9"`` and a bare ``9`` both read as
``'9'``. Scale comes from many documents; one document is parsed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_ATTRIBUTES = ("max_seats", "max_weight", "max_distance", "engine_type")
FLAT_COLUMNS = ("manufacturer", "aircraft_model") + CATALOG_ATTRIBUTES

_TEXT_MAP = "map<string,string>"


def _whole_object(json_text):
    """The one JSON object that makes up the whole text, as a map; NULL for anything else.

    Inside an array, text after the object is an error or a second element.
    """
    objects = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), f"array<{_TEXT_MAP}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def _entries(json_text):
    """Entries of a JSON object in document order as an array of (key, value-text)."""
    return F.map_entries(_whole_object(json_text))


def _last_occurrence(entries_df: DataFrame, keys: list[str], value: str, pos: str) -> DataFrame:
    """Keep, per key, the value at the highest position (a repeated JSON key means its last occurrence).

    A hash aggregate with partial aggregation, so no sort is needed.
    """
    return entries_df.groupBy(*keys).agg(F.max_by(F.col(value), F.col(pos)).alias(value))


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Per document: whether its body is a JSON object (``parsed``)."""
    return docs.select(
        "doc_id",
        _whole_object(F.col("body")).isNotNull().alias("parsed"),
    )


def flatten_models(docs: DataFrame) -> DataFrame:
    """One row per (manufacturer, model) over all documents, attributes as text.

    Within a document a repeated key means its last occurrence. Across
    documents the entry from the latest ``_ingested_at`` wins, ties going to the
    higher ``doc_id``. Bodies that are not JSON objects, empty objects and makers
    with no models yield no rows. Missing attributes are NULL; others are dropped.
    """
    makers = docs.select(
        "doc_id",
        "_ingested_at",
        F.posexplode(_entries(F.col("body"))).alias("maker_pos", "maker"),
    ).select("doc_id", "_ingested_at", "maker_pos", F.col("maker.key").alias("manufacturer"),
             F.col("maker.value").alias("maker_body"))
    makers = _last_occurrence(makers, ["doc_id", "_ingested_at", "manufacturer"], "maker_body", "maker_pos")

    models = makers.select(
        "doc_id",
        "_ingested_at",
        "manufacturer",
        F.posexplode(_entries(F.col("maker_body"))).alias("model_pos", "model"),
    ).select("doc_id", "_ingested_at", "manufacturer", "model_pos",
             F.col("model.key").alias("aircraft_model"), F.col("model.value").alias("attrs_body"))
    models = _last_occurrence(models, ["doc_id", "_ingested_at", "manufacturer", "aircraft_model"], "attrs_body", "model_pos")

    attrs = models.select(
        "doc_id",
        "_ingested_at",
        "manufacturer",
        "aircraft_model",
        F.posexplode(_entries(F.col("attrs_body"))).alias("attr_pos", "attr"),
    ).where(F.col("attr.key").isin(*CATALOG_ATTRIBUTES))
    # The last occurrence of each attribute inside a model wins.
    per_attr = attrs.groupBy("doc_id", "_ingested_at", "manufacturer", "aircraft_model").agg(
        *[
            F.max_by(F.col("attr.value"), F.when(F.col("attr.key") == a, F.col("attr_pos"))).alias(a)
            for a in CATALOG_ATTRIBUTES
        ]
    )
    # Models whose attribute object is empty or not an object still form a row.
    model_rows = models.select("doc_id", "_ingested_at", "manufacturer", "aircraft_model").join(
        per_attr, ["doc_id", "_ingested_at", "manufacturer", "aircraft_model"], "left"
    )
    version = F.struct("_ingested_at", "doc_id")
    latest = model_rows.groupBy("manufacturer", "aircraft_model").agg(
        F.max_by(F.struct(*CATALOG_ATTRIBUTES), version).alias("a")
    )
    return latest.select("manufacturer", "aircraft_model", *[F.col(f"a.{c}").alias(c) for c in CATALOG_ATTRIBUTES])


def catalog_parse_report(docs: DataFrame) -> DataFrame:
    """One row: documents read, documents that could not be parsed as JSON objects."""
    parsed = parsed_documents(docs)
    return parsed.agg(
        F.count("*").alias("documents"),
        F.count_if(~F.col("parsed")).alias("unparsed_documents"),
    )


def export_csv(df: DataFrame, path: str) -> str:
    """Write rows as CSV with a header line, keeping values' own outer spaces; quotes are doubled."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# Reference SQL (DuckDB) for the flattened catalogue over a view named
# ``aircraft_catalog``: keys and values are zipped by position so that a
# repeated key keeps its last occurrence, as in the Spark version above.
FLATTEN_CATALOG_SQL = r"""
WITH docs AS (
    SELECT doc_id, _ingested_at, body FROM aircraft_catalog
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
maker_entries AS (
    SELECT doc_id, _ingested_at,
           unnest(json_keys(body)) AS manufacturer,
           unnest(json_extract(body, '$.*')) AS maker_body,
           unnest(generate_series(1, len(json_keys(body)))) AS pos
    FROM docs
),
makers AS (
    SELECT * FROM maker_entries
    QUALIFY row_number() OVER (PARTITION BY doc_id, manufacturer ORDER BY pos DESC) = 1
),
model_entries AS (
    SELECT doc_id, _ingested_at, manufacturer,
           unnest(json_keys(maker_body)) AS aircraft_model,
           unnest(json_extract(maker_body, '$.*')) AS attrs,
           unnest(generate_series(1, len(json_keys(maker_body)))) AS pos
    FROM makers WHERE json_type(maker_body) = 'OBJECT'
),
models AS (
    SELECT * FROM model_entries
    QUALIFY row_number() OVER (PARTITION BY doc_id, manufacturer, aircraft_model ORDER BY pos DESC) = 1
),
attr_entries AS (
    SELECT doc_id, manufacturer, aircraft_model,
           unnest(json_keys(attrs)) AS attr,
           unnest(json_extract(attrs, '$.*')) AS val,
           unnest(generate_series(1, len(json_keys(attrs)))) AS pos
    FROM models WHERE json_type(attrs) = 'OBJECT'
),
attr_last AS (
    SELECT * FROM attr_entries
    QUALIFY row_number() OVER (PARTITION BY doc_id, manufacturer, aircraft_model, attr ORDER BY pos DESC) = 1
),
per_model AS (
    SELECT m.doc_id, m._ingested_at, m.manufacturer, m.aircraft_model,
           max(CASE WHEN a.attr = 'max_seats' THEN json_extract_string(a.val, '$') END) AS max_seats,
           max(CASE WHEN a.attr = 'max_weight' THEN json_extract_string(a.val, '$') END) AS max_weight,
           max(CASE WHEN a.attr = 'max_distance' THEN json_extract_string(a.val, '$') END) AS max_distance,
           max(CASE WHEN a.attr = 'engine_type' THEN json_extract_string(a.val, '$') END) AS engine_type
    FROM models m LEFT JOIN attr_last a
      ON a.doc_id = m.doc_id AND a.manufacturer = m.manufacturer AND a.aircraft_model = m.aircraft_model
    GROUP BY ALL
)
SELECT manufacturer, aircraft_model, max_seats, max_weight, max_distance, engine_type
FROM per_model
QUALIFY row_number() OVER (PARTITION BY manufacturer, aircraft_model ORDER BY _ingested_at DESC, doc_id DESC) = 1
"""
