"""The seven catalogue dumps: names, column lists, and readers that clean them.

Every dump column is a nullable string. Cleaning turns the missing token into
NULL in every column and changes nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.text import NULL_TOKEN, null_token_to_null

# Column lists of the dumps, in file order.
DUMP_COLUMNS: dict[str, list[str]] = {
    "title_basics": [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "name_basics": [
        "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles",
    ],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "title_akas": [
        "titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle",
    ],
}

DUMP_TABLES: list[str] = list(DUMP_COLUMNS)

# The ledger of years already moved to the staging area.
LEDGER_TABLE = "staged_years"


def dump_schema(name: str) -> T.StructType:
    """All-string schema of a dump, in file order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in DUMP_COLUMNS[name]])


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``, as delivered."""
    return spark.read.parquet(table_path(root, name))


def normalize_nulls(df: DataFrame, token: str = NULL_TOKEN) -> DataFrame:
    """Every string column with the missing token turned into NULL; one projection."""
    return df.select(
        *[
            null_token_to_null(F.col(f.name), token).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


@dataclass
class Dumps:
    """Cleaned, lazily read dumps. Each attribute is a DataFrame whose missing
    tokens are NULL; Spark prunes unused columns at the scan."""

    titles: DataFrame
    ratings: DataFrame
    crew: DataFrame
    principals: DataFrame
    names: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> Dumps:
        def load(name: str) -> DataFrame:
            return normalize_nulls(read_table(spark, root, name))

        return cls(
            titles=load("title_basics"),
            ratings=load("title_ratings"),
            crew=load("title_crew"),
            principals=load("title_principals"),
            names=load("name_basics"),
        )

