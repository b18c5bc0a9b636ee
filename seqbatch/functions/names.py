"""Value mappings and file naming rules of the submission workflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Specimen organism assumed when a manifest has no specimen_organism column.
DEFAULT_ORGANISM = "mycobacteria"
# Organisms a manifest may name.
ORGANISMS = ("mycobacteria", "sars-cov-2")
# Instrument platforms a manifest may name.
PLATFORMS = ("illumina", "ont")
# Accepted control values ('' means not a control).
CONTROLS = ("positive", "negative", "")
# Credits a sample costs by organism; any other organism costs the second.
CREDITS_MYCOBACTERIA = 10
CREDITS_OTHER = 1


def organism_or_default(organism: Column) -> Column:
    return F.coalesce(organism, F.lit(DEFAULT_ORGANISM))


def control_flag(control: Column) -> Column:
    """'positive' -> true, 'negative' -> false, anything else -> null."""
    return (F.when(control == "positive", F.lit(True))
            .when(control == "negative", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def default_batch_name(batch_name: Column, collection_date: Column) -> Column:
    """A null, '' or ' ' batch name becomes 'batch_' + collection date."""
    return F.when(batch_name.isNull() | batch_name.isin("", " "),
                  F.concat(F.lit("batch_"), collection_date)).otherwise(batch_name)


def content_type(path: Column) -> Column:
    return F.when(path.endswith(".gz"), F.lit("application/gzip")).otherwise(F.lit("text/plain"))


def tail_after(text: Column, mark: str) -> Column:
    """Text after the first occurrence of ``mark``; empty when absent."""
    pos = F.instr(text, mark)
    return F.when(pos > 0, text.substr(pos + 1, F.length(text))).otherwise(F.lit(""))


def output_file_name(filename: Column) -> Column:
    """Result file name on disk: the first '_' replaced by '.'."""
    return F.regexp_replace(filename, r"^([^_]*)_", "$1.")


def renamed_output(name: Column, filename: Column) -> Column:
    """Result file named by local sample: name + '.' + text after the first '_'."""
    return F.concat(name, F.lit("."), tail_after(filename, "_"))


def renamed_input(name: Column, filename: Column) -> Column:
    """Input file named by local sample: name + '.' + text after the first '.'."""
    return F.concat(name, F.lit("."), tail_after(filename, "."))
