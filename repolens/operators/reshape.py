"""Reshaping of the nested extracts into the topic records and flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def languages_to_map(df: DataFrame, list_col: str = "language", out_col: str = "languages") -> DataFrame:
    """Turn ``[(name, bytes)]`` into a map; a repeated name keeps its later entry.

    ``map_from_entries`` raises on duplicate keys, so entries whose name recurs
    later in the list are dropped first. An empty list gives an empty map.
    """
    entries = F.filter(F.col(list_col), lambda e: e["name"].isNotNull())
    indexed = F.transform(entries, lambda e, i: F.struct(e["name"].alias("k"), i.alias("i")))
    kept = F.filter(
        F.transform(entries, lambda e, i: F.struct(e.alias("e"), i.alias("i"))),
        lambda x: ~F.exists(indexed, lambda y: (y["k"] == x["e"]["name"]) & (y["i"] > x["i"])),
    )
    as_entries = F.transform(kept, lambda x: F.struct(x["e"]["name"].alias("key"), x["e"]["bytes"].alias("value")))
    return df.withColumn(
        out_col,
        F.when(F.size(entries) == 0, F.create_map().cast("map<string,bigint>")).otherwise(
            F.map_from_entries(as_entries)
        ),
    )


def shape_commits(df: DataFrame) -> DataFrame:
    """Build the commit record: repo_names, commit, author (name), date (seconds)."""
    return df.select(
        F.col("repo_name").alias("repo_names"),
        F.col("commit"),
        F.col("author.name").alias("author"),
        F.col("author.date.seconds").alias("date"),
    )


def project_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select nested fields under new names, e.g. ``{"author_name": "author.name"}``."""
    return df.select(*[F.col(p).alias(n) for n, p in paths.items()])


def flatten_structs(df: DataFrame, root: str | None = None, sep: str = ".") -> DataFrame:
    """Lift struct fields to top-level columns; deeper leaves get dotted names.

    With ``root`` only that struct column is lifted. A leaf below an array
    stays an array column of that leaf.
    """
    def leaves(dtype, path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from leaves(f.dataType, path + [f.name])
        else:
            yield path

    cols = []
    for field in df.schema.fields:
        if root is not None and field.name != root:
            cols.append(F.col(f"`{field.name}`"))
            continue
        for path in leaves(field.dataType, [field.name]):
            ref = F.col(".".join(f"`{p}`" for p in path))
            name = sep.join(path[1:] if root is not None else path)
            cols.append(ref.alias(name))
    return df.select(*cols)


def explode_commits(df: DataFrame, array_col: str = "repo_names") -> DataFrame:
    """One row per array element; an empty array gives none, repeats are kept."""
    others = [c for c in df.columns if c != array_col]
    return df.select(F.explode(array_col).alias("repo_name"), *others)


def explode_languages(df: DataFrame, map_col: str = "languages") -> DataFrame:
    """One row per map entry: repo_name, language, language_size."""
    others = [c for c in df.columns if c != map_col]
    return df.select(*others, F.explode(map_col).alias("language", "language_size"))
