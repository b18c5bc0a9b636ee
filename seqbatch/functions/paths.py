"""Path expressions: folder and base name, resolution against a manifest
folder with '.' and '..' collapsed, and the accepted read file extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File name endings accepted as FASTQ read files (case-sensitive).
FASTQ_EXTENSIONS = (".fastq", ".fq", ".fastq.gz", ".fq.gz")
FASTQ_NAME_PATTERN = r"\.(fastq|fq)(\.gz)?\z"


def folder_of(path: Column) -> Column:
    """Text before the last '/' (empty when the path has none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def base_name(path: Column) -> Column:
    """Text after the last '/' (the whole path when it has none)."""
    return F.element_at(F.split(path, "/"), -1)


def normalise_path(path: Column) -> Column:
    """Drop empty and '.' parts; each '..' removes the part before it (at the
    root it is dropped).  The result starts with '/'.  Runs as one
    ``aggregate`` over the split parts, inside generated code."""
    parts = F.split(path, "/")
    empty = F.array().cast("array<string>")

    def step(acc: Column, part: Column) -> Column:
        return (
            F.when(part.isin("", "."), acc)
            .when(part == "..", F.when(F.size(acc) == 0, acc)
                  .otherwise(F.slice(acc, 1, F.size(acc) - 1)))
            .otherwise(F.concat(acc, F.array(part)))
        )

    return F.concat(F.lit("/"), F.array_join(F.aggregate(parts, empty, step), "/"))


def resolve_against(manifest_path: Column, written: Column) -> Column:
    """A path written in a manifest as an absolute, normalised path: kept if
    it starts with '/', else joined to the folder of the manifest."""
    joined = F.when(written.startswith("/"), written).otherwise(
        F.concat(folder_of(manifest_path), F.lit("/"), written))
    return F.when(written.isNull(), F.lit(None).cast("string")).otherwise(normalise_path(joined))


def is_fastq_name(name: Column) -> Column:
    """True when the name ends with an accepted FASTQ extension."""
    return name.rlike(FASTQ_NAME_PATTERN)


def is_blank(value: Column) -> Column:
    """Null or the empty string."""
    return value.isNull() | (value == "")
