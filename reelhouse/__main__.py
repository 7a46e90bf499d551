"""Run one job over the dump tables under a folder and show or store its result.

    python -m reelhouse JOB ROOT [--out URI] [--show N]
    python -m reelhouse update_chart_tables ROOT --deployment FOLDER

With ``--out`` the result is written as Parquet (replacing what is there);
otherwise the first rows are shown. ``python -m reelhouse --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from reelhouse.plans import catalogue, charts, dashboard, lake, links, loading, staging, tables
from reelhouse.plans.lake import Layout
from reelhouse.session import build_session
from reelhouse.streaming import files as streaming_files

JOBS = {
    "build_title_catalogue": catalogue.build_title_catalogue,
    "build_fact_table": lake.build_fact_table,
    "fact_quality_report": lake.fact_quality_report,
    "publish_fact_to_lake": lake.publish_fact_to_lake,
    "partition_fact_by_year": lake.partition_fact_by_year,
    "read_partitioned_lake": lake.read_partitioned_lake,
    "read_year_partition": lake.read_year_partition,
    "list_lake_years": lake.list_lake_years,
    "reconcile_stages": lake.reconcile_stages,
    "check_fact_invariants": lake.check_fact_invariants,
    "title_type_counts": lake.title_type_counts,
    "year_text_frequencies": lake.year_text_frequencies,
    "rating_text_frequencies": lake.rating_text_frequencies,
    "staged_year_set": staging.staged_year_set,
    "latest_staged_year": staging.latest_staged_year,
    "pending_years": staging.pending_years,
    "stage_next_year": staging.stage_next_year,
    "backfill_all_years": staging.backfill_all_years,
    "audit_raw_tables": loading.audit_raw_tables,
    "read_warehouse_columns": loading.read_warehouse_columns,
    "refresh_from_dumps": loading.refresh_from_dumps,
    "dashboard_refresh": loading.dashboard_refresh,
    "stream_stage_lake": streaming_files.stream_stage_lake,
    "credits_by_year": dashboard.credits_by_year,
    "mean_rating_by_year": dashboard.mean_rating_by_year,
    "rating_histogram": dashboard.rating_histogram,
    "rating_box_by_genre": dashboard.rating_box_by_genre,
    "rating_outliers_by_genre": dashboard.rating_outliers_by_genre,
    "approx_rating_box_by_genre": dashboard.approx_rating_box_by_genre,
    "top_genre_shares": dashboard.top_genre_shares,
    "rating_correlations": dashboard.rating_correlations,
    "votes_rating_points": dashboard.votes_rating_points,
    "name_word_frequencies": dashboard.name_word_frequencies,
    "name_word_collocations": dashboard.name_word_collocations,
    "describe_numeric": dashboard.describe_numeric,
    "approx_describe_numeric": dashboard.approx_describe_numeric,
    "missing_percent": dashboard.missing_percent,
    "dashboard_profile": dashboard.dashboard_profile,
    "normalize_null_tokens": tables.normalize_null_tokens,
    "cast_year_filter": tables.cast_year_filter,
    "coerce_numeric_columns": tables.coerce_numeric_columns,
    "complete_cases": tables.complete_cases,
    "first_genre": tables.first_genre,
    "explode_genres": tables.explode_genres,
    "join_ratings": tables.join_ratings,
    "join_crew": tables.join_crew,
    "join_principals": tables.join_principals,
    "join_names": tables.join_names,
    "table_shape": tables.table_shape,
    "null_counts": tables.null_counts,
    "sort_ratings_as_text": tables.sort_ratings_as_text,
    "preview_rows": tables.preview_rows,
    "top_credited_people": tables.top_credited_people,
    "title_level_mean_rating_by_year": tables.title_level_mean_rating_by_year,
    "tokenize_names": tables.tokenize_names,
    "audit_dump_links": links.audit_dump_links,
    "filmmaker_track_records": links.filmmaker_track_records,
    "season_ratings": links.season_ratings,
}

# Jobs that work on a standing deployment.
STANDING_JOBS = {"update_chart_tables": charts.update_deployment_charts}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS | STANDING_JOBS))
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for each dump")
    parser.add_argument("--deployment", help="folder of the standing deployment, for jobs that work on one")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS | STANDING_JOBS)))
        return 0
    if not args.root:
        parser.error("ROOT is required")
    if (args.job in STANDING_JOBS) != bool(args.deployment):
        parser.error(f"--deployment goes with: {', '.join(STANDING_JOBS)}")
    spark = build_session()
    if args.deployment:
        result = STANDING_JOBS[args.job](spark, args.root, Layout.under(args.deployment))
    else:
        result = JOBS[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
