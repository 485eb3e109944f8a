"""The star schema: six dimensions, the keyed fact table and the view that navigates it.

Dimensions are derived from the kept rows of the first (UPT) sheet, before the unpivot: every
such row with at least one month column yields at least one merged row, and the left joins never
drop one, so the distinct labels and their first appearance are the same as over the merged
table, at a fraction of the rows.  Surrogate ids number the distinct labels by their first row
(file path, then row index); the ranking window sees only the distinct labels, never the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import presets
from tidemark.operators import sheets as sh

# Star tables: name -> (key columns, label column or None for the natural-key dimensions).
LABEL_DIMENSIONS = {
    "status": ("status_id", "status"),
    "reporter_type": ("reporter_id", "reporter_type"),
    "mode": ("mode_id", "mode"),
    "type_of_service": ("tos_id", "tos"),
}

FACT_TABLE = "AgencyModeMonth"
FACT_KEY = ("ntd_id", "status_id", "reporter_id", "uace_cd", "mode_id", "tos_id", "month", "year")
FACT_COLUMNS = FACT_KEY + tuple(presets.MEASURES)
FACT_SCHEMA = (
    "ntd_id long, status_id int, reporter_id int, uace_cd long, mode_id int, tos_id int, month int, year int, "
    + ", ".join(f"{m} double" for m in presets.MEASURES)
)
PRIMARY_KEYS = {
    "agency": ("ntd_id",),
    "status": ("status_id",),
    "reporter_type": ("reporter_id",),
    "urbanized_area": ("uace_cd",),
    "mode": ("mode_id",),
    "type_of_service": ("tos_id",),
    FACT_TABLE: FACT_KEY,
}
# Fact column -> (dimension table, dimension key) for each reference.
REFERENCES = {
    "ntd_id": ("agency", "ntd_id"),
    "status_id": ("status", "status_id"),
    "reporter_id": ("reporter_type", "reporter_id"),
    "uace_cd": ("urbanized_area", "uace_cd"),
    "mode_id": ("mode", "mode_id"),
    "tos_id": ("type_of_service", "tos_id"),
}
DIMENSION_LABELS = {
    "agency": "agency_name",
    "status": "status",
    "reporter_type": "reporter_type",
    "urbanized_area": "uza_name",
    "mode": "mode",
    "type_of_service": "tos",
}
STAR_TABLES = ("agency", "status", "reporter_type", "urbanized_area", "mode", "type_of_service", FACT_TABLE)


def id_as_long(c: str) -> F.Column:
    """Padded id text -> integer; the text is always a whole number once padded."""
    return F.col(c).cast("long")


def first_rows(sheet_rows: DataFrame, sheet: str = presets.SHEETS[0]) -> DataFrame:
    """Kept rows of the first sheet that produce at least one merged row, with their identifiers."""
    rows = sh.with_headers(sh.kept_rows(sheet_rows, [sheet], dealt=False), sheet_rows)
    return rows.where(F.size("months") > 0).drop("cells", "header", "months")


def dim_agency(rows: DataFrame) -> DataFrame:
    """Distinct (ntd_id, agency) pairs; an id with two spellings gives two rows."""
    return rows.select(id_as_long("ntd_id").alias("ntd_id"), F.col("agency").alias("agency_name")).distinct()


def dim_urbanized_area(rows: DataFrame) -> DataFrame:
    """Distinct (uace_cd, uza_name) pairs; a code with two names gives two rows."""
    return rows.select(id_as_long("uace_cd").alias("uace_cd"), "uza_name").distinct()


def surrogate_dimension(rows: DataFrame, label: str, id_name: str, order: Sequence[str] = ("file_path", "row_idx")) -> DataFrame:
    """One id per distinct label (null included), numbered 1..n by the label's first row.

    The aggregation is partial on every partition, so only one row per label and partition is
    shuffled; the numbering window runs over the distinct labels alone.
    """
    first = rows.groupBy(label).agg(F.min(F.struct(*order)).alias("__first"))
    w = Window.orderBy("__first")
    return first.select(F.row_number().over(w).cast("int").alias(id_name), label)


def dim_status(rows: DataFrame) -> DataFrame:
    return surrogate_dimension(rows, "status", "status_id")


def dim_reporter_type(rows: DataFrame) -> DataFrame:
    return surrogate_dimension(rows, "reporter_type", "reporter_id")


def dim_mode(rows: DataFrame) -> DataFrame:
    return surrogate_dimension(rows, "mode", "mode_id")


def dim_type_of_service(rows: DataFrame) -> DataFrame:
    return surrogate_dimension(rows, "tos", "tos_id")


def dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """All six dimensions of the star, by table name."""
    return {
        "agency": dim_agency(rows),
        "status": dim_status(rows),
        "reporter_type": dim_reporter_type(rows),
        "urbanized_area": dim_urbanized_area(rows),
        "mode": dim_mode(rows),
        "type_of_service": dim_type_of_service(rows),
    }


def keep_ids(dim: DataFrame, known: DataFrame, id_name: str, label: str) -> DataFrame:
    """A label dimension in which labels that ``known`` has keep their ids, and new ones get the next free ids in order."""
    old = known.select(F.col(id_name).alias("__id"), F.col(label).alias("__label"))
    last = F.coalesce(F.max("__id").over(Window.partitionBy()), F.lit(0))
    order = Window.orderBy(F.col("__id").isNotNull(), id_name)  # new labels first
    both = dim.join(old, F.col(label).eqNullSafe(F.col("__label")), "full")
    numbered = both.withColumn("__last", last).where(F.col(id_name).isNotNull())
    return numbered.select(F.coalesce("__id", F.col("__last") + F.row_number().over(order)).cast("int").alias(id_name), label)


def with_keys(merged: DataFrame, label_dims: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the names and labels of each merged row by the keys of its dimensions; keep every row.

    The rows can be those of services or of single months.

    A label dimension holds one row per distinct label.  Adaptive execution measures it at run
    time and broadcasts it when it is under ``spark.sql.autoBroadcastJoinThreshold``, which is
    the size check; a larger one is joined by shuffle.  A label with no id would be a bug in the
    dimensions; it raises instead of loading a null.
    """
    fact = merged
    for table, (id_name, label) in LABEL_DIMENSIONS.items():
        dim = label_dims[table].select(id_name, F.col(label).alias(f"__{label}"))
        fact = fact.join(dim, F.col(label).eqNullSafe(F.col(f"__{label}")), "left").drop(f"__{label}")
    checked = {
        id_name: F.coalesce(F.col(id_name), F.raise_error(F.lit(f"{label} label without a {table} id")))
        for table, (id_name, label) in LABEL_DIMENSIONS.items()
    }
    names = {*presets.ID_COLUMNS, *checked}
    return fact.select(
        id_as_long("ntd_id").alias("ntd_id"),
        checked["status_id"].cast("int").alias("status_id"),
        checked["reporter_id"].cast("int").alias("reporter_id"),
        id_as_long("uace_cd").alias("uace_cd"),
        checked["mode_id"].cast("int").alias("mode_id"),
        checked["tos_id"].cast("int").alias("tos_id"),
        *[f"`{c}`" for c in fact.columns if c not in names],
    )


def fact_rows(keyed: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Keyed rows of single months in the columns of the fact table, and their ``labels``."""
    return keyed.select(
        *[c for c in FACT_KEY if c not in ("month", "year")],
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("int").alias("year"),
        *[F.col(m).cast("double").alias(m) for m in presets.MEASURES],
        *labels,
    )


def key_fact(merged: DataFrame, label_dims: Mapping[str, DataFrame]) -> DataFrame:
    """The fact table of merged rows: labels as ids, every row kept."""
    return fact_rows(with_keys(merged, label_dims))


def with_labels(keyed: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Keyed rows with the labels of their six dimensions; no match gives null labels."""
    out = keyed
    for column, (table, key) in REFERENCES.items():
        label = DIMENSION_LABELS[table]
        d = dims[table].select(F.col(key).alias(f"__{column}"), F.col(label).alias(label))
        out = out.join(d, F.col(column) == F.col(f"__{column}"), "left").drop(f"__{column}")
    return out


def star_view(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Each fact row with the labels of its six dimensions; no match gives null labels."""
    return with_labels(fact, dims).select(*FACT_COLUMNS, *DIMENSION_LABELS.values())


def star_view_sql(database: str) -> str:
    """The same navigation over the stored tables of ``database``."""
    joins, labels = [], []
    for column, (table, key) in REFERENCES.items():
        joins.append(f"LEFT JOIN `{database}`.`{table}` ON `{table}`.`{key}` = fact.`{column}`")
        labels.append(f"`{table}`.`{DIMENSION_LABELS[table]}`")
    return f"SELECT fact.*, {', '.join(labels)} FROM `{database}`.`{FACT_TABLE}` AS fact {' '.join(joins)}"
