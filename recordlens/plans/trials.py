"""Registry analyses: cleaning the export and answering the trial questions.

Every analysis takes the cleaned trial DataFrame (see ``clean_trials``) and
returns a lazy DataFrame.  The ``*_job(spark, root)`` functions read the
``trial_registry`` table of a folder of Parquet tables and run one analysis.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.dates import months_between_dates, parse_loose_date
from recordlens.functions.lists import (
    classify_by_keywords,
    clean_item_set,
    cohort_condition,
    split_items,
    trimmed_items,
)
from recordlens.operators.quality import (
    date_format_audit,
    fill_placeholder,
    flag_present,
    null_profile,
    placeholder_profile,
    trim_audit,
    trim_columns,
)
from recordlens.operators.summaries import (
    approx_quantiles,
    descriptive_stats,
    exact_quartiles,
    frequency,
    share_of_group,
)
from recordlens.operators.topk import top_k, top_k_per_group
from recordlens.session import read_table
from recordlens.sources.registry_schema import CLEAN_COLUMNS, TRIAL_COLUMNS, TRIMMED_COLUMNS

PLACEHOLDER = "N/A"

# Ordered keyword rules of the intervention classification: the first
# keyword found in the lower-cased item gives the label.
INTERVENTION_RULES = [
    ("drug", "Drug"),
    ("device", "Device"),
    ("surgery", "Procedure"),
    ("behaviour", "BEHAVIORAL"),
    ("biological", "BIOLOGICAL"),
]


# --------------------------------------------------------------------------
# Loading and cleaning
# --------------------------------------------------------------------------


def load_registry(spark: SparkSession, root: str) -> DataFrame:
    """The raw registry export with its 15 columns."""
    return read_table(spark, root, "trial_registry").select(*TRIAL_COLUMNS)


def fill_stage(raw: DataFrame) -> DataFrame:
    """Every column as text, NULL replaced by 'N/A'."""
    return fill_placeholder(raw, TRIAL_COLUMNS, PLACEHOLDER)


def trim_stage(filled: DataFrame) -> DataFrame:
    """The three code columns without surrounding spaces."""
    return trim_columns(filled, TRIMMED_COLUMNS)


def date_stage(trimmed: DataFrame) -> DataFrame:
    """Parsed start and completion dates and the completion flag."""
    return trimmed.withColumns(
        {
            "start_dt": parse_loose_date(F.col("start_date")),
            "completion_dt": parse_loose_date(F.col("completion_date")),
            # after the fill a missing date reads 'N/A', which the flag treats as absent
            "has_completion_date": flag_present(F.col("completion_date")),
        }
    )


def clean_trials(raw: DataFrame) -> DataFrame:
    """Fill, trim, then parse dates and flag, keeping every row.

    One projection over the scan after Catalyst collapses the stages, so the
    cleaning costs no shuffle and no extra pass.
    """
    return date_stage(trim_stage(fill_stage(raw))).select(*CLEAN_COLUMNS)


def register_clean_views(spark: SparkSession, raw: DataFrame, prefix: str = "trials") -> dict[str, DataFrame]:
    """Expose each cleaning stage as a replaceable temporary view.

    Views: ``{prefix}_raw``, ``{prefix}_filled``, ``{prefix}_trimmed`` and
    ``{prefix}_clean``; each later stage reads the previous view by name, so
    replacing one stage's view changes everything downstream.
    """
    raw.createOrReplaceTempView(f"{prefix}_raw")
    fill_stage(spark.table(f"{prefix}_raw")).createOrReplaceTempView(f"{prefix}_filled")
    trim_stage(spark.table(f"{prefix}_filled")).createOrReplaceTempView(f"{prefix}_trimmed")
    date_stage(spark.table(f"{prefix}_trimmed")).select(*CLEAN_COLUMNS).createOrReplaceTempView(
        f"{prefix}_clean"
    )
    return {s: spark.table(f"{prefix}_{s}") for s in ("raw", "filled", "trimmed", "clean")}


def remaining_nulls(clean: DataFrame) -> DataFrame:
    """NULL count per filled column; all zero after a correct fill."""
    return null_profile(clean, TRIAL_COLUMNS)


def write_clean_trials(clean: DataFrame, path: str) -> None:
    """Write the cleaned table as Parquet to a new folder after checking that
    no NULL is left; an existing folder is never replaced."""
    left = remaining_nulls(clean).first()
    bad = {c: left[c] for c in TRIAL_COLUMNS if left[c]}
    if bad:
        raise ValueError(f"NULLs remain after the fill: {bad}")
    clean.write.parquet(path)


def load_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_trials(load_registry(spark, root))


# --------------------------------------------------------------------------
# Profiling
# --------------------------------------------------------------------------


def registry_null_profile(raw: DataFrame) -> DataFrame:
    return null_profile(raw, TRIAL_COLUMNS)


def registry_placeholder_profile(clean: DataFrame) -> DataFrame:
    return placeholder_profile(clean, TRIAL_COLUMNS, PLACEHOLDER)


def registry_trim_audit(raw: DataFrame) -> DataFrame:
    filled = fill_stage(raw)
    return trim_audit(filled, ["study_type", "study_status", "funder_type"])


def key_null_summary(raw: DataFrame) -> DataFrame:
    names = {
        "study_type": "null_study_type",
        "study_status": "null_status",
        "conditions": "null_conditions",
        "start_date": "null_start_date",
        "completion_date": "null_completion_date",
    }
    return null_profile(raw, list(names), total_col="total_rows", names=names)


def registry_date_format_audit(raw: DataFrame) -> DataFrame:
    return date_format_audit(raw, ["start_date", "completion_date"])


def describe_schema(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ordinal, name and SQL type name.

    Built from the schema alone, so no data is read.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")


def preview_rows(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total, repeatable order (identifier first)."""
    order = ["nct_number", "last_update_posted"] + [
        c for c in clean.columns if c not in ("nct_number", "last_update_posted")
    ]
    return top_k(clean, [F.col(c).asc_nulls_first() for c in order], n)


# --------------------------------------------------------------------------
# The fourteen trial questions
# --------------------------------------------------------------------------


def total_trials(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("total_trials"))


def completion_status(clean: DataFrame) -> DataFrame:
    label = F.when(F.col("completion_dt").isNotNull(), "Completed").otherwise("Ongoing")
    return frequency(clean, [label.alias("trial_status")], "trial_count")


def duration_by(clean: DataFrame, key: str = "study_type") -> DataFrame:
    d = months_between_dates(F.col("completion_dt"), F.col("start_dt"))
    out = clean.groupBy(key).agg(
        F.round(F.avg(d), 1).alias("avg_duration_months"),
        F.round(F.max(d), 1).alias("max_duration_months"),
        F.count(F.lit(1)).alias("study_count"),
    )
    return out.orderBy(F.col("avg_duration_months").desc_nulls_last(), F.col(key))


def top_values(clean: DataFrame, col: str = "sponsor", k: int = 10, count_col: str = "num_trials") -> DataFrame:
    counts = frequency(clean, [col], count_col)
    return top_k(counts, [F.col(count_col).desc(), F.col(col).asc()], k)


def trials_per_year(clean: DataFrame) -> DataFrame:
    out = (
        clean.where(F.col("start_dt").isNotNull())
        .groupBy(F.year("start_dt").alias("start_year"))
        .agg(F.count(F.lit(1)).alias("trial_count"))
    )
    return out.orderBy("start_year")


def top_value_trend(clean: DataFrame, col: str = "sponsor", k: int = 5) -> DataFrame:
    """Yearly counts of the k values with most rows overall.

    Rows are aggregated once to (value, start year), undated rows under a
    NULL year.  Each value then carries its few yearly counts through the
    ranking, so the table is scanned once and nothing is joined.
    """
    per_year = clean.groupBy(col, F.year("start_dt").alias("year")).agg(F.count(F.lit(1)).alias("trial_count"))
    dated = F.when(F.col("year").isNotNull(), F.struct("year", "trial_count"))
    totals = per_year.groupBy(col).agg(F.sum("trial_count").alias("_n"), F.collect_list(dated).alias("_years"))
    top = top_k(totals, [F.col("_n").desc(), F.col(col).asc()], k).where(F.col(col).isNotNull())
    return top.select(col, F.inline("_years")).select("year", col, "trial_count").orderBy("year", col)


def condition_complexity(
    clean: DataFrame,
    col: str = "conditions",
    out_col: str = "condition_complexity",
    labels: tuple[str, str] = ("Multi-Condition", "Single Condition"),
) -> DataFrame:
    """Rows whose delimited list has more than one item (empty items count)
    against the rest."""
    label = F.when(F.size(split_items(F.col(col))) > 1, labels[0]).otherwise(labels[1])
    return frequency(clean, [label.alias(out_col)], "count")


def intervention_items(clean: DataFrame, rules=INTERVENTION_RULES) -> DataFrame:
    """One row per listed intervention with its class label."""
    item = F.explode(split_items(F.col("interventions"))).alias("item")
    return clean.select("start_dt", item).withColumn(
        "intervention_type", classify_by_keywords(F.col("item"), rules)
    )


def intervention_types(clean: DataFrame, rules=INTERVENTION_RULES) -> DataFrame:
    out = frequency(intervention_items(clean, rules), ["intervention_type"], "count")
    return out.orderBy(F.col("count").desc(), "intervention_type")


def top_item_trend(
    clean: DataFrame,
    col: str = "collaborators",
    k: int = 5,
    years_back: int = 5,
    as_of: _dt.date | None = None,
    out_col: str = "collaborator",
) -> DataFrame:
    """Yearly mentions of the k most mentioned list items of recent years.

    Years are filtered before the explode, and mentions are aggregated to
    (item, year) once; the ranking and the trend both read that aggregate.
    """
    as_of = as_of or _dt.date.today()
    hi = as_of.year
    lo = hi - years_back
    yr = F.year("start_dt")
    recent = clean.where(F.col("start_dt").isNotNull() & yr.between(lo, hi))
    items = recent.select(yr.alias("year"), F.explode(trimmed_items(F.col(col))).alias(out_col)).where(
        F.col(out_col) != PLACEHOLDER
    )
    per_year = items.groupBy(out_col, "year").agg(F.count(F.lit(1)).alias("count"))
    totals = per_year.groupBy(out_col).agg(F.sum("count").alias("_mentions"))
    top = top_k(totals, [F.col("_mentions").desc(), F.col(out_col).asc()], k).select(out_col)
    out = per_year.join(F.broadcast(top), out_col, "left_semi")
    return out.select("year", out_col, "count").orderBy(out_col, "year")


def enrollment_value(clean: DataFrame, col: str = "enrollment"):
    """A count column read as an integer; NULL for 'N/A' and other text."""
    return F.col(col).try_cast("bigint")


ENROLLMENT_NAMES = {
    "count": "total_trials",
    "min": "min_enrollment",
    "max": "max_enrollment",
    "mean": "avg_enrollment",
    "median": "median_enrollment",
    "q1": "q1",
    "q3": "q3",
    "std": "std_dev",
}


def positive_enrollment(clean: DataFrame, col: str = "enrollment") -> DataFrame:
    """Rows whose count column is an integer above zero, the value in ``_enrollment``."""
    v = enrollment_value(clean, col)
    return clean.withColumn("_enrollment", v).where(F.col("_enrollment") > 0)


def numeric_summary(clean: DataFrame, col: str = "enrollment") -> DataFrame:
    """Count, extremes, mean, exact quartiles and deviation of the positive
    integer values of ``col``."""
    return descriptive_stats(positive_enrollment(clean, col), F.col("_enrollment"), names=ENROLLMENT_NAMES)


def enrollment_stats_by_type(clean: DataFrame) -> DataFrame:
    return descriptive_stats(
        positive_enrollment(clean), F.col("_enrollment"), ["study_type"], names=ENROLLMENT_NAMES
    )


def study_type_frequency(clean: DataFrame) -> DataFrame:
    return frequency(clean, ["study_type"], "frequency").orderBy(F.col("frequency").desc(), "study_type")


def condition_items(clean: DataFrame, col: str = "conditions", out_col: str = "condition") -> DataFrame:
    """One row per trimmed list item (empty items and repeats kept)."""
    return clean.select("start_dt", F.explode(trimmed_items(F.col(col))).alias(out_col))


def top_conditions(clean: DataFrame, k: int = 10, col: str = "conditions", out_col: str = "condition") -> DataFrame:
    """The k most frequent trimmed items of a delimited list, ties by item."""
    counts = frequency(condition_items(clean, col, out_col), [out_col], "frequency")
    return top_k(counts, [F.col("frequency").desc(), F.col(out_col).asc()], k)


def mean_trial_length(clean: DataFrame) -> DataFrame:
    both = clean.where(F.col("start_dt").isNotNull() & F.col("completion_dt").isNotNull())
    d = months_between_dates(F.col("completion_dt"), F.col("start_dt"))
    return both.agg(F.round(F.avg(d), 2).alias("average_trial_length_months"))


def condition_cohort_trend(
    clean: DataFrame, stem: str = "diab", status: str = "COMPLETED", col: str = "conditions"
) -> DataFrame:
    """Per completion year, rows of a status whose ``col`` mentions ``stem``
    without a negated mention."""
    cohort = clean.where(
        F.col("completion_dt").isNotNull()
        & (F.upper("study_status") == F.lit(status))
        & cohort_condition(F.col(col), stem)
    )
    out = cohort.groupBy(F.year("completion_dt").alias("year")).agg(F.count(F.lit(1)).alias("study_count"))
    return out.orderBy("year")


# --------------------------------------------------------------------------
# Further registry analyses
# --------------------------------------------------------------------------


def duration_quartiles_by_type(clean: DataFrame) -> DataFrame:
    both = clean.where(F.col("start_dt").isNotNull() & F.col("completion_dt").isNotNull())
    d = months_between_dates(F.col("completion_dt"), F.col("start_dt"))
    out = exact_quartiles(both.withColumn("_d", d), F.col("_d"), ["study_type"], "months", "studies")
    return out.select("study_type", "studies", "min_months", "q1_months", "median_months", "q3_months", "max_months")


def top_conditions_per_year(clean: DataFrame, k: int = 3) -> DataFrame:
    dated = condition_items(clean.where(F.col("start_dt").isNotNull()))
    counts = dated.groupBy(F.year("start_dt").alias("start_year"), "condition").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    ranked = top_k_per_group(
        counts,
        ["start_year"],
        [F.col("mentions").desc(), F.col("condition").asc()],
        k,
        salt_col="condition",
    )
    return ranked.select("start_year", "rank", "condition", "mentions")


def condition_pairs(raw: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent unordered pairs of distinct conditions within a trial.

    Pairs are formed inside one row's own item set (a per-row self product of
    a short list), never across rows, and counted with a partial aggregate.
    """
    items = raw.select(F.array_sort(clean_item_set(F.col("conditions"))).alias("items"))
    pairs = items.where(F.size("items") > 1).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("items"),
                    lambda a, i: F.transform(
                        F.slice(F.col("items"), i + 2, F.size("items")),
                        lambda b: F.struct(a.alias("condition_a"), b.alias("condition_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.condition_a", "p.condition_b")
    counts = frequency(pairs, ["condition_a", "condition_b"], "trials")
    return top_k(counts, [F.col("trials").desc(), "condition_a", "condition_b"], k)


def sponsor_collaborator_pairs(raw: DataFrame, k: int = 20) -> DataFrame:
    rows = raw.where(F.col("sponsor").isNotNull()).select(
        F.trim("sponsor").alias("sponsor"),
        F.explode(clean_item_set(F.col("collaborators"))).alias("collaborator"),
    )
    counts = frequency(rows, ["sponsor", "collaborator"], "trials")
    return top_k(counts, [F.col("trials").desc(), "sponsor", "collaborator"], k)


def intervention_types_per_year(clean: DataFrame, rules=INTERVENTION_RULES) -> DataFrame:
    items = intervention_items(clean.where(F.col("start_dt").isNotNull()), rules)
    out = items.groupBy(F.year("start_dt").alias("start_year"), "intervention_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    return out.orderBy("start_year", F.col("count").desc(), "intervention_type")


def cohort_by_type(clean: DataFrame, stem: str = "diab") -> DataFrame:
    cohort = clean.where(cohort_condition(F.col("conditions"), stem)).withColumn(
        "_e", enrollment_value(clean)
    )
    pos = F.when(F.col("_e") > 0, F.col("_e"))
    return cohort.groupBy("study_type", F.upper("study_status").alias("study_status")).agg(
        F.count(F.lit(1)).alias("studies"),
        F.count(pos).alias("with_enrollment"),
        F.percentile(pos, F.lit(0.5)).alias("median_enrollment"),
    )


def funder_type_by_year(clean: DataFrame) -> DataFrame:
    counts = clean.where(F.col("start_dt").isNotNull()).groupBy(
        F.year("start_dt").alias("start_year"), "funder_type"
    ).agg(F.count(F.lit(1)).alias("trials"))
    return share_of_group(counts, "trials", ["start_year"])


def study_type_status_matrix(clean: DataFrame) -> DataFrame:
    return frequency(clean, ["study_type", "study_status"], "trials")


def enrollment_histogram(clean: DataFrame) -> DataFrame:
    v = F.col("_enrollment")
    bucket = (F.length(v.cast("string")) - 1).cast("int")
    counts = positive_enrollment(clean).groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trials"))
    lower = F.expr("cast(power(10, bucket) as bigint)")
    upper = F.expr("cast(power(10, bucket + 1) as bigint) - 1")
    out = share_of_group(counts, "trials", [])
    return out.select("bucket", lower.alias("lower"), upper.alias("upper"), "trials", "share")


# Deciles and quartiles reported by the approximate quantile summary.
APPROX_PROBS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.25, 0.75]


def enrollment_quantiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Enrollment quantiles with rank error at most n / accuracy (1e-4 n by default)."""
    return approx_quantiles(positive_enrollment(clean), F.col("_enrollment"), APPROX_PROBS, accuracy)


def trial_sample_by_type(clean: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Stratified Bernoulli sample per study type with at least one row each.

    Each row draws a uniform number; rows under ``fraction`` are kept, and a
    stratum where none was kept contributes the row with the smallest draw,
    found with a partial ``min_by`` aggregate rather than a per-stratum sort.
    """
    from recordlens.operators.sampling import stratified_sample

    return stratified_sample(clean, "study_type", fraction, seed)


# --------------------------------------------------------------------------
# Jobs: (spark, root) -> DataFrame
# --------------------------------------------------------------------------


def clean_trials_job(spark: SparkSession, root: str) -> DataFrame:
    return register_clean_views(spark, load_registry(spark, root))["clean"]


def null_profile_job(spark, root):
    return registry_null_profile(load_registry(spark, root))


def placeholder_profile_job(spark, root):
    return registry_placeholder_profile(load_clean(spark, root))


def trim_audit_job(spark, root):
    return registry_trim_audit(load_registry(spark, root))


def key_null_summary_job(spark, root):
    return key_null_summary(load_registry(spark, root))


def date_format_audit_job(spark, root):
    return registry_date_format_audit(load_registry(spark, root))


def describe_schema_job(spark, root):
    return describe_schema(load_clean(spark, root))


def preview_rows_job(spark, root):
    return preview_rows(load_clean(spark, root))


def total_trials_job(spark, root):
    return total_trials(load_clean(spark, root))


def completion_status_job(spark, root):
    return completion_status(load_clean(spark, root))


def duration_by_type_job(spark, root):
    return duration_by(load_clean(spark, root), "study_type")


def top_sponsors_job(spark, root):
    return top_values(load_clean(spark, root), "sponsor", 10, "num_trials")


def trials_per_year_job(spark, root):
    return trials_per_year(load_clean(spark, root))


def top_sponsor_trend_job(spark, root):
    return top_value_trend(load_clean(spark, root), "sponsor", 5)


def condition_complexity_job(spark, root):
    return condition_complexity(load_clean(spark, root))


def intervention_types_job(spark, root):
    return intervention_types(load_clean(spark, root))


def top_collaborator_trend_job(spark, root, as_of: _dt.date | None = None):
    return top_item_trend(load_clean(spark, root), as_of=as_of)


def enrollment_stats_job(spark, root):
    return numeric_summary(load_clean(spark, root))


def study_type_frequency_job(spark, root):
    return study_type_frequency(load_clean(spark, root))


def top_conditions_job(spark, root):
    return top_conditions(load_clean(spark, root))


def mean_trial_length_job(spark, root):
    return mean_trial_length(load_clean(spark, root))


def condition_cohort_trend_job(spark, root):
    return condition_cohort_trend(load_clean(spark, root))


def enrollment_stats_by_type_job(spark, root):
    return enrollment_stats_by_type(load_clean(spark, root))


def duration_quartiles_by_type_job(spark, root):
    return duration_quartiles_by_type(load_clean(spark, root))


def top_conditions_per_year_job(spark, root):
    return top_conditions_per_year(load_clean(spark, root))


def condition_pairs_job(spark, root):
    return condition_pairs(load_registry(spark, root))


def sponsor_collaborator_pairs_job(spark, root):
    return sponsor_collaborator_pairs(load_registry(spark, root))


def intervention_types_per_year_job(spark, root):
    return intervention_types_per_year(load_clean(spark, root))


def cohort_by_type_job(spark, root):
    return cohort_by_type(load_clean(spark, root))


def funder_type_by_year_job(spark, root):
    return funder_type_by_year(load_clean(spark, root))


def study_type_status_matrix_job(spark, root):
    return study_type_status_matrix(load_clean(spark, root))


def enrollment_histogram_job(spark, root):
    return enrollment_histogram(load_clean(spark, root))


def enrollment_quantiles_approx_job(spark, root):
    return enrollment_quantiles_approx(load_clean(spark, root))


def trial_sample_by_type_job(spark, root):
    return trial_sample_by_type(load_clean(spark, root))


def collaboration_components(raw: DataFrame) -> DataFrame:
    """Institutions grouped into networks linked through shared trials.

    Linking every institution of a row to the row's smallest institution
    yields the same components as linking every two of them, with one link
    per institution instead of all pairs.
    """
    from recordlens.operators.graph import connected_components

    members = F.array_distinct(
        F.filter(
            F.concat(
                F.array(F.trim("sponsor")),
                F.coalesce(trimmed_items(F.col("collaborators")), F.array().cast("array<string>")),
            ),
            lambda x: x.isNotNull() & (x != F.lit("")) & (x != F.lit(PLACEHOLDER)),
        )
    )
    rows = raw.select(members.alias("m"))
    nodes = rows.select(F.explode("m").alias("node"))
    anchor = F.array_min("m")
    edges = rows.where(F.size("m") > 1).select(anchor.alias("a"), F.explode("m").alias("b"))
    out = connected_components(nodes, edges)
    return out.select(F.col("node").alias("institution"), "component", "component_size")


def sponsor_collaboration_components_job(spark, root):
    return collaboration_components(load_registry(spark, root))


# --------------------------------------------------------------------------
# The cleaning stages one by one, and the views
# --------------------------------------------------------------------------

# Columns whose NULLs the fill check counts: all but the identifier, the
# title and the enrollment.
FILL_CHECK_COLUMNS = [c for c in TRIAL_COLUMNS if c not in ("nct_number", "study_title", "enrollment")]


def fill_check(filled: DataFrame) -> DataFrame:
    """NULLs left after the fill in the columns the analyses read; all zero."""
    return null_profile(filled, FILL_CHECK_COLUMNS)


def completion_flag(raw: DataFrame) -> DataFrame:
    """The completion flag of every row beside the raw completion date."""
    return raw.select("nct_number", "completion_date", flag_present(F.col("completion_date")).alias("has_completion_date"))


def parse_dates(trimmed: DataFrame) -> DataFrame:
    """The trimmed table with the two parsed dates appended."""
    return trimmed.withColumns(
        {"start_dt": parse_loose_date(F.col("start_date")), "completion_dt": parse_loose_date(F.col("completion_date"))}
    )


def view_scan(spark: SparkSession, raw: DataFrame, name: str = "trial_registry_view") -> DataFrame:
    """Register a DataFrame under a name and read it back through SQL."""
    raw.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {name}")


def clean_view_summary(spark: SparkSession, raw: DataFrame, prefix: str = "trials") -> DataFrame:
    """Register the four cleaning views and describe each: rows and columns.

    The views are read by name, so this checks the layered views end to end.
    """
    views = register_clean_views(spark, raw, prefix)
    parts = [
        spark.table(f"{prefix}_{stage}").agg(
            F.lit(f"{prefix}_{stage}").alias("view"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len(df.columns)).alias("columns"),
        )
        for stage, df in views.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_placeholder_job(spark, root):
    return fill_stage(load_registry(spark, root))


def fill_check_job(spark, root):
    return fill_check(fill_stage(load_registry(spark, root)))


def trim_columns_job(spark, root):
    return trim_stage(fill_stage(load_registry(spark, root)))


def parse_dates_job(spark, root):
    return parse_dates(trim_stage(fill_stage(load_registry(spark, root))))


def completion_flag_job(spark, root):
    return completion_flag(load_registry(spark, root))


def view_scan_job(spark, root):
    return view_scan(spark, load_registry(spark, root))


def clean_views_job(spark, root):
    return clean_view_summary(spark, load_registry(spark, root))
