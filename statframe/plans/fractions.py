"""Fraction jobs: reduction, Unicode labelling, label metrics and chart data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, count

from statframe.functions.text import label_metrics
from statframe.operators import fractions
from statframe.operators.charts import bubble_table, with_radius
from statframe.operators.glyphs import parse_entries_from_texts
from statframe.operators.joins import lookup_first
from statframe.operators.relational import expand_range
from statframe.plans.report import log, report
from statframe.plans.scripts import store_glyph_entries
from statframe.sources.catalog import Namespace, save_managed
from statframe.sources.revisions import RevisionStore
from statframe.sources.tables import load_distinct, load_table
from statframe.sources.workspace import cached, new_folder_path

MAX_D = 12


class FractionStudy(NamedTuple):
    """Study results: ``labels`` with their metrics, and ``rejected`` files with missing digits."""

    labels: DataFrame
    rejected: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> FractionStudy:
        """Load the results of the latest completed run from ``folder``."""
        latest = RevisionStore(spark, folder).latest()
        if latest is None:
            raise FileNotFoundError(f"no fraction study has finished in {folder}")
        labels = spark.read.parquet(f"{latest.path}/fractions").select(
            "*", *label_metrics("f")
        )
        return cls(labels, spark.read.parquet(f"{latest.path}/rejected"))


def run_fraction_study(
    files: DataFrame, folder: str, max_d: int = MAX_D
) -> FractionStudy:
    """Label fractions with denominators up to ``max_d`` per source file, using that file's glyphs.

    Each run writes ``entries``, ``fractions`` and ``rejected`` as a single revision in ``folder``,
    which replaces the previous revision only after all three writes succeed.
    """
    spark = files.sparkSession
    files = files.where(col("body").isNotNull())
    with RevisionStore(spark, folder).writing() as path:
        entries = store_glyph_entries(files, f"{path}/entries")
        with cached(
            fractions.build_document_glyph_lookups(files, entries, "file_id", max_d)
        ) as lookups:
            _find_rejected_files(lookups).write.parquet(f"{path}/rejected")
            valid = lookups.where(array_size("lacking") == 0)
            fractions.label_with_document_glyphs(valid, max_d).write.parquet(
                f"{path}/fractions"
            )
    log.info("The files rejected for missing digits are listed in %s/rejected", path)
    return FractionStudy.read(spark, folder)


def fraction_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fraction labels and their metrics for each source file, using only its own glyphs."""
    files = load_table(spark, data_dir, "script_files")
    return run_fraction_study(files, new_folder_path(spark, "fraction_study")).labels


def glyph_map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that cannot label every fraction up to twelfths, with their missing digits."""
    files = load_table(spark, data_dir, "script_files").where(col("body").isNotNull())
    entries = parse_entries_from_texts(files, "file_id", "body")
    return _find_rejected_files(
        fractions.build_document_glyph_lookups(files, entries, "file_id", MAX_D)
    )


def fraction_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save labelled fractions up to twelfths as a managed table; return it with label metrics."""
    glyphs = load_table(spark, data_dir, "glyphs")
    table = Namespace.scratch(spark, "fractions").table("fractions")
    stored = save_managed(fractions.reduced_fractions(spark, MAX_D, glyphs), table)
    report(
        "Needed digits without a glyph", fractions.find_missing_digits(stored, glyphs)
    )
    return stored.select("*", *label_metrics("f"))


def fraction_bubble_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled ``(d, n)`` bubble chart data for fractions up to twelfths, sized by value."""
    labelled = fractions.reduced_fractions(
        spark, MAX_D, load_table(spark, data_dir, "glyphs")
    )
    return with_radius(labelled, "r").select("d", "n", "r", "f", "radius")


def expand_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's denominator range into one row per denominator."""
    requests = load_table(spark, data_dir, "fraction_requests")
    return expand_range(requests, "min_d", "max_d", "d").select("request_id", "d")


def requested_fraction_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the labelled reduced fractions for each request, including very large ranges."""
    requests = load_table(spark, data_dir, "fraction_requests")
    expanded = fractions.expand_fractions(requests, "min_d", "max_d")
    labelled = fractions.fraction_label(expanded, load_table(spark, data_dir, "glyphs"))
    return labelled.select("request_id", "n", "d", "r", "f")


def pair_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's greatest common divisor and reduce the ratio to lowest terms."""
    return fractions.reduce_to_lowest_terms(
        load_table(spark, data_dir, "fraction_pairs")
    ).drop("n", "d")


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ratio with its precomposed glyph, falling back to superscripts and subscripts."""
    pairs = load_table(spark, data_dir, "fraction_pairs")
    return fractions.fraction_label(pairs, load_table(spark, data_dir, "glyphs"))


def glyph_lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first matching glyph for each ratio, falling back to plain ``n/d``."""
    pairs = load_table(spark, data_dir, "fraction_pairs")
    keys = pairs.select("pair_id", fractions.fraction_key().alias("lookup_key"))
    entries = load_table(spark, data_dir, "glyphs").select(
        col("ascii_text").alias("lookup_key"),
        "glyph_no",
        col("utf8_text").alias("shown"),
    )
    return lookup_first(
        keys, entries, ["lookup_key"], ["glyph_no"], "shown", col("lookup_key")
    )


def pair_bubble_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled bubble per reduced proper fraction, sized by its count of input pairs."""
    n, d = col("n"), col("d")
    proper = load_table(spark, data_dir, "fraction_pairs").where((n > 0) & (n < d))
    reduced = (
        fractions.reduce_to_lowest_terms(proper)
        .select("reduced_n", "reduced_d")
        .toDF("n", "d")
    )
    bubbles = bubble_table(reduced, "n", "d", size=count("*"))
    return fractions.fraction_label(
        bubbles, load_table(spark, data_dir, "glyphs")
    ).select(n, d, (n / d).alias("r"), "f", col("size").alias("n_pairs"), "radius")


def height_nearest_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every height to the nearest fraction up to twelfths, and label the mixed number."""
    heights = load_distinct(spark, data_dir, "pupils", "height")
    rounded = fractions.nearest_fraction(heights, "height", MAX_D).drop("height")
    return fractions.with_mixed_number_label(
        rounded, load_table(spark, data_dir, "glyphs")
    )


def _find_rejected_files(lookups: DataFrame) -> DataFrame:
    n_missing = array_size("lacking")
    missing = array_join("lacking", ",").alias("lacking")
    return lookups.where(n_missing > 0).select(
        "file_id", n_missing.alias("n_lacking"), missing
    )
