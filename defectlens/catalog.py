"""Every job of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the production tables as Parquet
(``glass_history.parquet``, ``defect_points.parquet`` and so on). Jobs that
write tables write them under the session's output folder (see
``defectlens.session.output_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.operators import change, flow, maps, periods, quality, ranking, screening
from defectlens.operators import analytics, commonality, drift, exposure, finding_groups as grouping, intervals, prediction, repeaters, scratches, similar_requests
from defectlens.plans import backfill, jobs
from defectlens.session import output_dir
from defectlens.sources import Tables
from defectlens.streaming import history as streams


#: Part of every output folder. Raise it when a change makes stored tables or stream progress unusable.
STATE_VERSION = 2


def _out(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Where job ``name`` keeps its tables for the input folder ``tables_dir``."""
    tag = hashlib.sha1(f"{tables_dir}|{STATE_VERSION}".encode()).hexdigest()[:12]
    return f"{output_dir(spark).rstrip('/')}/{name}/{tag}"


def _ckpt(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A stream's progress lives beside the tables it writes, so the two always move together."""
    return f"{_out(spark, name, tables_dir)}/_stream_progress"


# ---------------------------------------------------------------- time


def iso_week_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with their ISO year-week, preferring the supplied label."""
    return periods.with_week(Tables(spark, tables_dir).history())


def trailing_window_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of each of the five overlapping trailing windows."""
    return periods.trailing_windows(Tables(spark, tables_dir).history())


def recency_bucket_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows labelled with their first recency bucket (or out of range)."""
    return periods.recency_bucket(Tables(spark, tables_dir).history())


def recency_bucket_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency buckets with the day bounds of the trailing windows."""
    return periods.recency_bucket(Tables(spark, tables_dir).history(), aligned=True)


def latest_weeks_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of the four latest ISO weeks."""
    return periods.latest_weeks_global(Tables(spark, tables_dir).history(), 4)


def latest_periods_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows of the two latest dates per factory and product."""
    r = Tables(spark, tables_dir).rollup()
    return periods.latest_periods_grouped(r.where(F.col("window_frame") == "DATE"), ["factory", "product"], "period", 2)


# ---------------------------------------------------------------- screening


def glass_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and sum of quantities per model, code and glass."""
    return screening.glass_quantities(Tables(spark, tables_dir).history())


def line_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector L01 findings."""
    return screening.line_zscore(Tables(spark, tables_dir).history())


def unit_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector L02 findings."""
    return screening.unit_zscore(Tables(spark, tables_dir).history())


def finding_gap_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large the excess of each line and unit finding surely is."""
    return intervals.finding_gap_intervals(Tables(spark, tables_dir).history())


def daily_unit_dpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily DPU per unit and code on well-sampled days."""
    return screening.daily_unit_dpu(Tables(spark, tables_dir).history())


def daily_spike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector L03 findings."""
    return screening.daily_spike(Tables(spark, tables_dir).history())


def daily_unit_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every qualifying day scored against its unit's days."""
    return screening.daily_unit_zscores(screening.daily_unit_dpu(Tables(spark, tables_dir).history()))


def unit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VCD and SHP unit of each glass in a photo line."""
    return screening.unit_pairs(Tables(spark, tables_dir).history())


def pair_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector L04 findings."""
    return screening.pair_zscore(Tables(spark, tables_dir).history())


def pair_dpu_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unit pair against its line per window, without gates."""
    return screening.pair_dpu_matrix(Tables(spark, tables_dir).history())


def slot_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector L05 findings."""
    return screening.slot_correlation(Tables(spark, tables_dir).history())


def slot_dpu_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPU by cassette slot per line, model and code."""
    return screening.slot_dpu_profile(Tables(spark, tables_dir).history())


def unit_commonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's share of defective glasses against its share of all glasses, per window."""
    return commonality.unit_commonality(Tables(spark, tables_dir).history())


def screening_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five detectors over five windows; writes the findings table."""
    t = Tables(spark, tables_dir)
    return jobs.run_screening(spark, t.history(), _out(spark, "screening_findings", tables_dir))


def finding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings with the group of those that describe the same trouble."""
    return grouping.finding_groups(screening_findings(spark, tables_dir), Tables(spark, tables_dir).history())


def screening_backfill_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening as of every Sunday; writes findings partitioned by as-of date."""
    t = Tables(spark, tables_dir)
    return backfill.run_backfill(spark, t.history(), _out(spark, "screening_backfill_weekly", tables_dir))


def finding_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, high runs and first and last as-of date of each finding key."""
    return backfill.finding_recurrence(screening_backfill_weekly(spark, tables_dir))


def findings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The findings register after merging every weekly as-of screening."""
    bf = screening_backfill_weekly(spark, tables_dir)
    sundays = backfill.sunday_anchors(backfill.data_days(Tables(spark, tables_dir).history()))
    return backfill.run_findings_register(spark, bf, _out(spark, "findings_upsert", tables_dir),
                                          sundays[-1][0] if sundays else None)


# ---------------------------------------------------------------- weekly change


def weekly_dpu_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five latest well-sampled weeks of DPU per model and code."""
    return change.weekly_dpu_trend(Tables(spark, tables_dir).history())


def dpu_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-to-week DPU moves above the per-code threshold."""
    return change.ChangeAnalysis(Tables(spark, tables_dir).history()).shifts


def line_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's contribution to each shift."""
    return change.line_contributions(Tables(spark, tables_dir).history())


def weekly_change_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lines that best explain each shift; writes trend, shifts and explanation."""
    t = Tables(spark, tables_dir)
    return jobs.run_change_analysis(spark, t.history(), _out(spark, "weekly_change_explanation", tables_dir))[
        "explanation"]


def line_control_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily line DPU against u-chart limits from the 28 days before."""
    return change.line_control_limits(Tables(spark, tables_dir).history())


def weekly_line_dpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPU per line, model, code and week, without gates."""
    return change.weekly_line_dpu(Tables(spark, tables_dir).history())


def code_pareto_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pareto of codes per model and week."""
    return change.code_pareto_weekly(Tables(spark, tables_dir).history())


def weekly_dpu_breakpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week each model and code's DPU changed level most clearly."""
    return change.weekly_dpu_breakpoint(Tables(spark, tables_dir).history())


def shift_dpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPU per line, code, ISO week and work shift."""
    return exposure.shift_dpu(Tables(spark, tables_dir).history())


def queue_time_dpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPU by the minutes that glasses waited between photo step and oven."""
    return exposure.queue_time_dpu(Tables(spark, tables_dir).history())


def defect_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of defective glasses on each unit."""
    return exposure.defect_runs(Tables(spark, tables_dir).history())


def defect_risk_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected defects of each glass and code from the units it passed."""
    return prediction.defect_risk(Tables(spark, tables_dir).history())


# ---------------------------------------------------------------- routes


def flow_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PHT-to-OVN route rows of each glass over the latest four weeks."""
    return flow.flow_routes(Tables(spark, tables_dir).history())


def flow_route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DPU and weekly change per route."""
    return flow.flow_route_stats(Tables(spark, tables_dir).history())


def route_flow_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean route DPU and change per PHT line and per OVN line."""
    return flow.route_flow_analysis(Tables(spark, tables_dir).history())


def route_flow_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route marginals without repetition inflation."""
    return flow.route_flow_deduped(Tables(spark, tables_dir).history())


def route_volume_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct glasses per route and week."""
    return flow.route_volume_matrix(Tables(spark, tables_dir).history())


# ---------------------------------------------------------------- maps


def dual_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect points with micro cells and macro zones."""
    return maps.dual_grid(Tables(spark, tables_dir).points())


def finding_glasses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glasses behind each drill request."""
    t = Tables(spark, tables_dir)
    return maps.finding_glasses(t.requests(), t.history())


def map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked-map features per drill request."""
    t = Tables(spark, tables_dir)
    return maps.Drilldown(t.requests(), t.history(), t.points()).request_features()


def map_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern label per drill request."""
    t = Tables(spark, tables_dir)
    return maps.Drilldown(t.requests(), t.history(), t.points()).request_patterns()


def map_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points behind each drill request with cells and pattern."""
    t = Tables(spark, tables_dir)
    return maps.map_drilldown(t.requests(), t.history(), t.points())


def findings_to_map_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen, then drill high one-week findings down to tagged points; writes both tables."""
    t = Tables(spark, tables_dir)
    return jobs.run_findings_drilldown(spark, t.history(), t.points(), _out(spark, "findings_to_map_drilldown", tables_dir))


def shift_map_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect maps before and after each weekly shift, for the lines that explain it."""
    t = Tables(spark, tables_dir)
    return maps.shift_map_comparison(weekly_change_explanation(spark, tables_dir), t.history(), t.points())


def repeater_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where defects recur on many glasses, and the line or unit these glasses have in common."""
    t = Tables(spark, tables_dir)
    return repeaters.repeater_sources(t.history(), t.points())


def unit_drift_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose defects slowly drift away from the rest of their process."""
    return drift.unit_drift_episodes(Tables(spark, tables_dir).history())


def per_glass_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern of each glass's own map per code."""
    return maps.per_glass_patterns(Tables(spark, tables_dir).points())


def unit_map_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern behind every unit, code and window."""
    t = Tables(spark, tables_dir)
    return maps.unit_map_patterns(t.history(), t.points())


def weekly_pattern_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern per model, code and ISO week."""
    t = Tables(spark, tables_dir)
    return maps.weekly_pattern_labels(t.history(), t.points())


def macro_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and glasses per code, week and macro zone."""
    return maps.macro_zone_counts(Tables(spark, tables_dir).points())


def panel_defect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and glasses per code, week and panel position."""
    return maps.panel_defect_counts(Tables(spark, tables_dir).points())


def micro_cell_repeaters_by_glass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro cells hit on many of a week's glasses."""
    return maps.micro_cell_repeaters_by_glass(Tables(spark, tables_dir).points())


def approx_top_defect_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty busiest micro cells per code."""
    return maps.approx_top_defect_cells(Tables(spark, tables_dir).points())


def cell_cluster_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of dense micro cells per code and week."""
    return analytics.cell_cluster_components(Tables(spark, tables_dir).points())


def point_density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density clusters of each drill request's points."""
    t = Tables(spark, tables_dir)
    return analytics.point_density_clusters(maps.Drilldown(t.requests(), t.history(), t.points()))


# ---------------------------------------------------------------- ranking


def worst_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five codes by mean DPU over the latest two dates."""
    return ranking.worst_codes(Tables(spark, tables_dir).rollup())


def worst_code_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows tagged with their code's worst-code rank."""
    return ranking.tag_worst_codes(Tables(spark, tables_dir).rollup())


def worst_codes_all_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst codes for dates, weeks and months at once."""
    return ranking.worst_codes_all_frames(Tables(spark, tables_dir).rollup())


def rollup_week_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-to-week shifts in the upstream weekly summary."""
    return ranking.rollup_week_shifts(Tables(spark, tables_dir).rollup())


# ---------------------------------------------------------------- loads, validation, quality


def history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed history rows parsed from uploads; writes typed rows and a quarantine."""
    t = Tables(spark, tables_dir)
    return jobs.run_history_load(spark, t.upload(), _out(spark, "history_load", tables_dir))


def unit_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two or three units whose shared glasses are worse than any part of the combination explains."""
    return jobs.run_unit_combinations(spark, Tables(spark, tables_dir).history(), _out(spark, "unit_combinations", tables_dir))


def glass_scratches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scratches on single glasses, at any angle."""
    return scratches.glass_scratches(Tables(spark, tables_dir).points())


def similar_past_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each drill request, the five earlier ones with the most similar defect maps."""
    t = Tables(spark, tables_dir)
    return similar_requests.similar_past_requests(similar_requests.zone_profiles(t.requests(), t.history(), t.points()))


def history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with validated uploads upserted by row key."""
    t = Tables(spark, tables_dir)
    return jobs.run_history_merge(spark, t.history(), t.upload(), _out(spark, "history_merge", tables_dir))


def upload_impact_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings that the uploads add, remove or change; writes the comparison."""
    t = Tables(spark, tables_dir)
    return jobs.run_upload_impact(spark, t.history(), t.upload(), _out(spark, "upload_impact_screening", tables_dir))


def history_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows passing validation; writes the quarantine."""
    t = Tables(spark, tables_dir)
    return jobs.run_history_validation(spark, t.history(), t.equipment(), _out(spark, "history_validation", tables_dir))


def points_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid defect points; writes the quarantine."""
    t = Tables(spark, tables_dir)
    return jobs.run_points_validation(spark, t.points(), _out(spark, "points_validation", tables_dir))


def history_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history rows written partitioned by day, read back."""
    t = Tables(spark, tables_dir)
    return jobs.run_partitioned_write(spark, t.history(), _out(spark, "history_partitioned_write", tables_dir))


def history_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every history column."""
    return quality.history_quality_report(Tables(spark, tables_dir).history())


def duplicate_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows delivered more than once."""
    return quality.duplicate_history_rows(Tables(spark, tables_dir).history())


def unregistered_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units missing from the registry."""
    t = Tables(spark, tables_dir)
    return quality.unregistered_units(t.history(), t.equipment())


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late history rows per day and process."""
    return quality.late_arrivals(Tables(spark, tables_dir).history())


def noread_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of no-read glass ids per process, line and day."""
    return quality.noread_share(Tables(spark, tables_dir).history())


def noread_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with the glasses that unread rows belong to; writes the repaired table."""
    return jobs.run_noread_recovery(spark, Tables(spark, tables_dir).history(), _out(spark, "noread_recovery", tables_dir))


def map_history_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History quantities against mapped points per glass and code."""
    t = Tables(spark, tables_dir)
    return quality.map_history_reconciliation(t.history(), t.points())


def orphan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points whose glass is not in the history."""
    t = Tables(spark, tables_dir)
    return quality.orphan_points(t.points(), t.history())


def rollup_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, malformed or inconsistent summary rows."""
    return quality.rollup_consistency(Tables(spark, tables_dir).rollup())


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of each drill request before analysis."""
    t = Tables(spark, tables_dir)
    glasses = maps.finding_glasses(t.requests(), t.history())
    return quality.request_validation(t.requests(), t.history(), glasses)


def glass_defect_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One defect summary row per glass."""
    return quality.glass_defect_profile(Tables(spark, tables_dir).history())


def glass_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units each glass visited, in time order."""
    return quality.glass_routes(Tables(spark, tables_dir).history())


def equipment_status_dpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit DPU before and since the unit's current status."""
    t = Tables(spark, tables_dir)
    return quality.equipment_status_dpu(t.history(), t.equipment())


# ---------------------------------------------------------------- approximate and modelling


def approx_distinct_glasses_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct glasses per line, model, code and week."""
    return analytics.approx_distinct_glasses_weekly(Tables(spark, tables_dir).history())


def approx_unit_dpu_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of per-glass defects per unit and code."""
    return analytics.approx_unit_dpu_quantiles(Tables(spark, tables_dir).history())


def unit_effect_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive unit effects on per-glass defects per model and code."""
    return analytics.unit_effect_model(Tables(spark, tables_dir).history())


def dpu_forecast_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's DPU per model and code from the weekly trend."""
    return analytics.dpu_forecast_weekly(Tables(spark, tables_dir).history())


# ---------------------------------------------------------------- streaming


def _table_glob(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def history_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history ingested as a stream into a store without repeats."""
    name = "history_stream_ingest"
    store = streams.ingest_history(spark, _table_glob(tables_dir, "glass_history"), _out(spark, name, tables_dir),
                                   _ckpt(spark, name, tables_dir))
    return store.history()


def upload_stream_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads validated as a stream: accepted rows (quarantine written beside)."""
    name = "upload_stream_validation"
    return streams.upload_stream_validation(spark, _table_glob(tables_dir, "history_upload"),
                                            _out(spark, name, tables_dir), _ckpt(spark, name, tables_dir))


def stream_daily_unit_dpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily unit DPU kept current while history streams in."""
    name = "stream_daily_unit_dpu"
    return streams.stream_daily_unit_dpu(spark, _table_glob(tables_dir, "glass_history"),
                                         _out(spark, name, tables_dir), _ckpt(spark, name, tables_dir))


def stream_screening_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings kept equal to a screening of everything streamed in so far."""
    name = "stream_screening_findings"
    return streams.stream_screening_findings(spark, _table_glob(tables_dir, "glass_history"),
                                             _out(spark, name, tables_dir), _ckpt(spark, name, tables_dir))


def stream_point_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone counts kept current while defect points stream in."""
    name = "stream_point_zone_counts"
    return streams.stream_point_zone_counts(spark, _table_glob(tables_dir, "defect_points"),
                                            _out(spark, name, tables_dir), _ckpt(spark, name, tables_dir))


def stream_shift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly shift alerts kept current while history streams in."""
    name = "stream_shift_alerts"
    return streams.stream_shift_alerts(spark, _table_glob(tables_dir, "glass_history"),
                                       _out(spark, name, tables_dir), _ckpt(spark, name, tables_dir))
