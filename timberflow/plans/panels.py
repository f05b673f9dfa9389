"""Policy panels: cleaned, trimmed import records with parent heading and policy flag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberflow.functions.exprs import period_int
from timberflow.functions.ranks import nearest_rank, rank_select
from timberflow.operators import cleaning, policy, trimming
from timberflow.operators.kept_cuts import KeptCuts
from timberflow.operators.profiling import profile_columns
from timberflow.plans.inputs import PLACEBO, REGULATED, cleaned, regulated_scope, scope_for
from timberflow.sources import schemas, sinks
from timberflow.sources.tables import read_reports, read_table
from timberflow.storage import job_dir, written


def cleaned_imports(spark: SparkSession, data_dir: str, extract: str = REGULATED) -> DataFrame:
    """Cleaned import records, checkpointed: both the cuts and the trim read them."""
    return cleaned(spark, data_dir, extract, ("M",)).checkpoint()


def low_tail_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimming.low_tail_cuts(cleaned_imports(spark, data_dir))


def cuts_by_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None, landings: int = 4) -> DataFrame:
    """The trimming cuts after each of ``landings`` groups of report batches, oldest first.

    The cuts are those of the reports current at that time. They are kept in ``out_dir``,
    where a later run takes in only batches that are new since.
    """
    kept = KeptCuts(spark, out_dir or job_dir(spark, "kept_cuts"))
    reports = read_reports(spark, data_dir, REGULATED)
    # The window runs over one row per batch, a list of downloads.
    batches = written(spark, reports.groupBy("batch").agg(F.min("landed_at").alias("at")).select(
        "batch", F.ntile(landings).over(Window.orderBy("at", "batch")).alias("landing")), "landings")
    found = []
    for landing in range(1, landings + 1):
        kept.land(reports.join(batches.where(F.col("landing") == landing), "batch", "left_semi"))
        found.append(kept.cuts().select(F.lit(landing).alias("landing"), "measure", "n", "cut"))
    return reduce(DataFrame.unionByName, found)


def approx_low_tail_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimming.approx_low_tail_cuts(cleaned_imports(spark, data_dir))


def trimmed_imports(spark: SparkSession, data_dir: str, extract: str = REGULATED) -> DataFrame:
    clean = cleaned_imports(spark, data_dir, extract)
    return trimming.trim_low_outliers(clean, trimming.low_tail_cuts(clean))


def trim_low_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_imports(spark, data_dir)


def attach_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.attach_parent(trimmed_imports(spark, data_dir), regulated_scope(spark, data_dir))


def _flagged(spark: SparkSession, data_dir: str, match: str = "exact", dedupe: bool = False) -> DataFrame:
    sc = regulated_scope(spark, data_dir)
    return policy.policy_flag(
        policy.attach_parent(trimmed_imports(spark, data_dir), sc), sc, match=match, dedupe=dedupe
    )


def policy_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir)


def policy_flag_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir, match="since")


def policy_flag_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir, dedupe=True)


def panel_table(spark: SparkSession, data_dir: str, extract: str = REGULATED) -> DataFrame:
    """Unsorted panel of one product set (regulated or placebo)."""
    sc = scope_for(spark, data_dir, extract)
    trimmed = trimmed_imports(spark, data_dir, extract)
    return policy.policy_flag(policy.attach_parent(trimmed, sc), sc)


def _panel_job(spark: SparkSession, data_dir: str, extract: str, out: str, profile: bool) -> DataFrame:
    sc = written(spark, scope_for(spark, data_dir, extract), "scope")
    clean = cleaned_imports(spark, data_dir, extract)
    trimmed = trimming.trim_low_outliers(clean, trimming.low_tail_cuts(clean))
    final = written(spark, policy.policy_flag(policy.attach_parent(trimmed, sc), sc), "panel")
    sinks.write_csv(final.orderBy(*policy.PANEL_ORDER), f"{out}/panel")
    if profile:
        profile_columns(clean).write.parquet(f"{out}/profile_cleaned")
        profile_columns(final).write.parquet(f"{out}/profile_panel")
    return sinks.read_csv(spark, f"{out}/panel", schemas.PANEL)


def policy_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regulated panel written as sorted comma CSV (nulls first), with profiles beside it."""
    out = out_dir or job_dir(spark, "policy_panel")
    return _panel_job(spark, data_dir, REGULATED, out, profile=True)


def placebo_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Placebo panel written as sorted comma CSV (nulls first)."""
    out = out_dir or job_dir(spark, "placebo_panel")
    return _panel_job(spark, data_dir, PLACEBO, out, profile=False)


def panel_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """First rows of the regulated panel in written order, with their position.

    A top-k: each partition keeps its best ``rows`` before one small final sort.
    """
    panel = panel_table(spark, data_dir)
    order = [F.asc_nulls_first(c) for c in policy.PANEL_ORDER] + [
        F.asc_nulls_first(c) for c in panel.columns if c not in policy.PANEL_ORDER
    ]
    top = panel.orderBy(*order).limit(rows)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *panel.columns)


def partitioned_panel_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regulated panel as Parquet partitioned by period, read back with periods as strings."""
    out = out_dir or job_dir(spark, "partitioned_panel_write")
    sinks.write_partitioned(panel_table(spark, data_dir), f"{out}/panel", "period")
    return sinks.read_partitioned(spark, f"{out}/panel", schemas.PANEL)


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(panel_table(spark, data_dir))


def panel_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for name, extract in (("regulated", REGULATED), ("placebo", PLACEBO)):
        parts.append(
            panel_table(spark, data_dir, extract).groupBy(
                F.lit(name).alias("panel"), "reporter_iso", "period", "policy"
            ).agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("net_wgt").alias("net_wgt"),
                F.sum("primary_value").alias("primary_value"),
            )
        )
    return parts[0].unionByName(parts[1])


def stacked_did_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regulated (treated = 1) and placebo (treated = 0) panels with post and log value."""
    first = regulated_scope(spark, data_dir).groupBy("reporter_iso").agg(
        F.min(period_int(F.col("year_implementation"))).alias("first_year")
    )
    stacked = panel_table(spark, data_dir, REGULATED).withColumn("treated", F.lit(1)).unionByName(
        panel_table(spark, data_dir, PLACEBO).withColumn("treated", F.lit(0))
    )
    # One row per reporter under a law: bounded by the number of countries.
    joined = stacked.join(F.broadcast(first), "reporter_iso", "left")
    post = F.when(
        F.col("first_year").isNotNull() & (period_int(F.col("period")) >= F.col("first_year")), 1
    ).otherwise(0)
    log_value = F.when(F.col("primary_value") > 0, F.log(F.col("primary_value")))
    return joined.select(
        "period", "reporter_iso", "partner_iso", "cmd_code", "parent_code", "net_wgt",
        "primary_value", "policy", F.col("treated").cast("int").alias("treated"),
        F.col("first_year").cast("int").alias("first_year"), post.cast("int").alias("post"),
        log_value.alias("log_value"),
    )


def pre_post_policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per law, mean yearly in-scope import value before and after it took effect."""
    sc = regulated_scope(spark, data_dir)
    law_start = sc.groupBy("due_diligence_policy").agg(
        F.min(period_int(F.col("year_implementation"))).alias("_y")
    )
    membership = sc.select("due_diligence_policy", "reporter_iso", F.col("code").alias("cmd_code")).distinct()
    rows = trimmed_imports(spark, data_dir).join(membership, ["reporter_iso", "cmd_code"]).join(
        F.broadcast(law_start), "due_diligence_policy"
    )
    phase = F.when(period_int(F.col("period")) < F.col("_y"), "before").otherwise("after")
    agg = rows.groupBy("due_diligence_policy", phase.alias("phase")).agg(
        F.countDistinct("period").alias("years"), F.sum("primary_value").alias("total_value")
    )
    return agg.select("*", (F.col("total_value") / F.col("years")).alias("mean_yearly_value"))


def regulated_import_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each reporter's trimmed regulated imports."""
    yearly = trimmed_imports(spark, data_dir).groupBy("reporter_iso", "period").agg(
        F.coalesce(F.sum("primary_value"), F.lit(0.0)).alias("value")
    )
    prev = yearly.select(
        F.col("reporter_iso").alias("_r"),
        (period_int(F.col("period")) + 1).alias("_next"),
        F.col("value").alias("prev_value"),
    )
    joined = yearly.join(
        prev,
        (F.col("reporter_iso") == F.col("_r")) & (period_int(F.col("period")) == F.col("_next")),
        "left",
    )
    growth = F.when(F.col("prev_value").isNull() | (F.col("prev_value") == 0), None).otherwise(
        F.col("value") / F.col("prev_value") - 1
    )
    return joined.select("reporter_iso", "period", "value", "prev_value", growth.alias("growth"))


def scope_trade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each regulated reporter's chapter-44 imports its own law covers, per year."""
    sc = regulated_scope(spark, data_dir)
    reporters = sc.select("reporter_iso").distinct()
    covered = sc.select("reporter_iso", F.col("code").alias("cmd_code")).distinct().withColumn("_cov", F.lit(True))
    rows = (
        cleaned(spark, data_dir, REGULATED, ("M",))
        .where(F.col("cmd_code").startswith("44"))
        .join(F.broadcast(reporters), "reporter_iso", "left_semi")
        .join(covered, ["reporter_iso", "cmd_code"], "left")
    )
    agg = rows.groupBy("reporter_iso", "period").agg(
        F.coalesce(F.sum("primary_value"), F.lit(0.0)).alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("_cov"), F.col("primary_value"))), F.lit(0.0)).alias("covered_value"),
    )
    share = F.when(F.col("total_value") == 0, None).otherwise(F.col("covered_value") / F.col("total_value"))
    return agg.select("*", share.alias("share"))


def policy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records with 0/1 in-force flags of every law for reporter and partner."""
    laws = read_table(spark, data_dir, "law_members")
    # One flag column per law: the law list is a small dimension read once to name the columns.
    keys = [r[0] for r in laws.select("law").distinct().orderBy("law").collect()]
    return policy.law_exposure(cleaned(spark, data_dir), laws, keys)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each cleaning and trimming rule removes, per extract, rules applied in order.

    One pass tags every report with the first row rule it breaks; the
    de-duplication and trimming counts come from the surviving rows, with the
    trimming cuts computed per extract. The number of jobs does not depend on
    the number of extracts.
    """
    reports = read_reports(spark, data_dir)
    rules = cleaning.clean_rules(flows=("M",))
    projected = reports.select("extract", *[F.col(c).alias(n) for c, n in zip(cleaning.TRADE_COLUMNS, cleaning.CLEAN_COLUMNS)])
    tag = None
    for name, rule in rules:
        broken = ~F.coalesce(rule, F.lit(False))
        tag = F.when(broken, name) if tag is None else tag.when(broken, name)
    tagged = projected.withColumn("_rule", tag.otherwise(None))
    order = [name for name, _ in rules] + ["duplicate", "trim"]
    per_rule = tagged.groupBy("extract", "_rule").agg(F.count(F.lit(1)).alias("_n"))
    survivors = tagged.where(F.col("_rule").isNull()).drop("_rule")
    distinct = survivors.distinct().checkpoint()
    survived = survivors.groupBy("extract").agg(F.count(F.lit(1)).alias("_survived"))
    kept = distinct.groupBy("extract").agg(F.count(F.lit(1)).alias("_distinct"))
    cuts = rank_select(_melt_with_extract(distinct), ["extract", "measure"], "value", nearest_rank(trimming.DEFAULT_Q))
    wide = cuts.groupBy("extract").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(f"_cut_{m}") for m in cleaning.MEASURES]
    )
    keep = None
    for m in cleaning.MEASURES:
        rule = F.col(m).isNull() | F.col(f"_cut_{m}").isNull() | (F.col(m) > F.col(f"_cut_{m}"))
        keep = rule if keep is None else keep & rule
    # One row per extract: broadcast, or each extract's rows would meet in one task.
    trimmed = distinct.join(F.broadcast(wide), "extract", "left").where(keep).groupBy("extract").agg(
        F.count(F.lit(1)).alias("_trimmed")
    )
    totals = reports.groupBy("extract").agg(F.count(F.lit(1)).alias("_total"))
    counts = {}
    for r in per_rule.collect():
        counts[(r["extract"], r["_rule"])] = r["_n"]
    stage_counts = {}
    for frame, col in ((survived, "_survived"), (kept, "_distinct"), (trimmed, "_trimmed"), (totals, "_total")):
        for r in frame.collect():
            stage_counts[(r["extract"], col)] = r[col]
    rows = []
    # One row per extract and rule: a table bounded by extracts x rules.
    for extract in sorted({e for e, _ in stage_counts}):
        remaining = stage_counts[(extract, "_total")]
        for name in order:
            if name == "duplicate":
                removed = stage_counts.get((extract, "_survived"), 0) - stage_counts.get((extract, "_distinct"), 0)
            elif name == "trim":
                removed = stage_counts.get((extract, "_distinct"), 0) - stage_counts.get((extract, "_trimmed"), 0)
            else:
                removed = counts.get((extract, name), 0)
            remaining -= removed
            rows.append((extract, name, removed, remaining))
    return spark.createDataFrame(rows, "extract string, rule string, removed bigint, remaining bigint")


def _melt_with_extract(rows: DataFrame) -> DataFrame:
    pairs = ", ".join(f"'{m}', `{m}`" for m in cleaning.MEASURES)
    return rows.selectExpr("extract", f"stack({len(cleaning.MEASURES)}, {pairs}) AS (measure, value)")
