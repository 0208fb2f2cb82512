"""Small published indicator files: headered CSVs and wide annual tables.

Such files are read as text and cast explicitly. Headers are kept exactly as
written unless a caller normalises them with ``conform_columns``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from regiondex.functions.columns import strip_space

# Delimiters a published CSV may use, in order of preference on a tie.
CANDIDATE_DELIMITERS = (",", ";", "\t", "|")


def _header_line(spark: SparkSession, path: str) -> str | None:
    rows = spark.read.text(path).limit(1).collect()
    return rows[0][0] if rows else None


def detect_delimiter(header: str) -> str:
    """The candidate delimiter that occurs most often in a header line, outside quotes."""
    header = re.sub(r'"[^"]*"', "", header)
    counts = [(header.count(d), -i, d) for i, d in enumerate(CANDIDATE_DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 0 else ","


def read_indicator_csv(spark: SparkSession, paths: str | Sequence[str], sep: str | None = None) -> DataFrame:
    """Read the first existing headered CSV among ``paths``, all columns as text.

    A byte-order mark is dropped; ``sep=None`` picks the delimiter from the
    header line. Doubled quotes inside quoted fields are read as one quote.
    """
    candidates = [paths] if isinstance(paths, str) else list(paths)
    for path in candidates:
        try:
            header = _header_line(spark, path)
        except AnalysisException:
            continue
        if header is None:
            continue
        delimiter = sep or detect_delimiter(header.lstrip("﻿"))
        df = (spark.read.option("header", True).option("sep", delimiter).option("escape", '"')
              .option("inferSchema", False).option("encoding", "UTF-8").csv(path))
        return df.toDF(*[c.lstrip("﻿") for c in df.columns])
    raise FileNotFoundError(f"none of the indicator files exist: {candidates}")


def normalise_header(name: str, style: str = "snake") -> str:
    """"snake": lower-case alphanumerics joined by underscores; "trim": trimmed only."""
    cleaned = name.replace("\u00a0", " ").strip()
    if style == "trim":
        return cleaned
    return re.sub(r"[^0-9a-z]+", "_", cleaned.lower()).strip("_")


class MissingColumnsError(ValueError):
    """Input lacks required columns; ``missing`` names them."""

    def __init__(self, missing: list[str], columns: list[str]) -> None:
        super().__init__(f"input lacks required columns {missing}; has {columns}")
        self.missing = missing


def conform_columns(df: DataFrame, required: Sequence[str] = (), rename: dict[str, str] | None = None,
                    style: str = "snake") -> DataFrame:
    """Normalise headers, apply renames and reject input lacking required columns.

    With the style "required", only the first header that matches each required
    column is normalised; all others stay as written.
    """
    if style == "required":
        first = {normalise_header(c): i for i, c in reversed(list(enumerate(df.columns)))}
        names = list(df.columns)
        for column in required:
            if column in first:
                names[first[column]] = column
        out = df.toDF(*names)
    else:
        out = df.toDF(*[normalise_header(c, style) for c in df.columns])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise MissingColumnsError(missing, out.columns)
    return out


def whole_number(col) -> F.Column:
    """Cell text without commas and surrounding white space, as bigint when whole."""
    text = F.regexp_replace(strip_space(col), ",", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def unpivot_annual(wide: DataFrame, id_col: str = "year", name: str = "region",
                   value: str = "population") -> DataFrame:
    """Wide year x area table to (area, year, value), without unreadable cells.

    Every column except ``id_col`` is one area, named by its header exactly.
    """
    areas = [c for c in wide.columns if c != id_col]
    text = wide.select(strip_space(F.col(f"`{id_col}`")).try_cast("int").alias("_year"),
                       *[F.col(f"`{c}`").cast("string").alias(c) for c in areas])
    long = text.unpivot("_year", [F.col(f"`{c}`") for c in areas], name, "_cell")
    return (long.select(F.col(name), F.col("_year").alias("year"), whole_number(F.col("_cell")).alias(value))
            .where(F.col(value).isNotNull()))
