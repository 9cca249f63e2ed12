"""Command line: run an extraction, the benchmark or the profiling reports.

    python -m wardgrid.cli extract --source timestamped --data DIR --out DIR [--exit-point All]
    python -m wardgrid.cli extract --source offsets --data DIR --out DIR [--scaler DIR/feature_scaler | --own-statistics]
    python -m wardgrid.cli benchmark --data DIR --out DIR
    python -m wardgrid.cli profile --data DIR --out DIR

The session comes from spark-submit (or a local one when run directly).
"""

from __future__ import annotations

import argparse

from wardgrid.config import EXIT_POINTS, ExtractConfig
from wardgrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="wardgrid")
    sub = p.add_subparsers(dest="command", required=True)
    ex = sub.add_parser("extract")
    ex.add_argument("--source", choices=("timestamped", "offsets"), required=True)
    ex.add_argument("--data", required=True)
    ex.add_argument("--out", required=True)
    ex.add_argument("--exit-point", choices=EXIT_POINTS, default="All")
    ex.add_argument("--age-min", type=float, default=18)
    ex.add_argument("--los-min", type=int, default=24)
    ex.add_argument("--los-max", type=int, default=240)
    ex.add_argument("--patient-group", default="generic")
    ex.add_argument("--ids", help="CSV file of stay ids to keep, with a header")
    ex.add_argument("--no-removal", action="store_true")
    ex.add_argument("--scaler", help="feature_scaler of a timestamped dataset, to scale the offset source")
    ex.add_argument("--own-statistics", action="store_true", help="scale the offset source with its own statistics")
    ex.add_argument("--cache")
    ex.add_argument("--force", action="store_true")
    bm = sub.add_parser("benchmark")
    bm.add_argument("--data", required=True)
    bm.add_argument("--out", required=True)
    pr = sub.add_parser("profile")
    pr.add_argument("--data", required=True)
    pr.add_argument("--out", required=True)
    args = p.parse_args(argv)
    spark = build_session()

    if args.command == "extract":
        from wardgrid.plans import extract

        cfg = ExtractConfig(age_min=args.age_min, los_min=args.los_min, los_max=args.los_max,
                            patient_group=args.patient_group, exit_point=args.exit_point,
                            no_removal=args.no_removal, ids_file=args.ids)
        if args.source == "timestamped":
            report = extract.extract_timestamped(spark, args.data, args.out, cfg, args.cache, args.force)
        else:
            report = extract.extract_offsets(spark, args.data, args.out, cfg, args.scaler, args.cache, args.force,
                                             args.own_statistics)
        report.show(truncate=False)
    elif args.command == "benchmark":
        from wardgrid.plans import benchmark

        benchmark.run_benchmark(spark, args.data, args.out).show(truncate=False)
        benchmark.class_balance(spark, args.data, args.out)
        benchmark.prediction_table(spark, args.data, args.out)
    else:
        from wardgrid.plans import profiling
        from wardgrid.sources.sinks import write_report

        out = args.out.rstrip("/")
        for name in ("missingness", "grain_check", "numeric_summary", "categorical_summary", "group_size_summary",
                     "outcome_prevalence", "rate_by_group", "histogram", "correlation_matrix", "flag_burden",
                     "source_comparison", "intervention_coverage", "variable_coverage", "top_k_values",
                     "age_bands"):
            write_report(getattr(profiling, name)(spark, args.data), f"{out}/{name}", fmt="json")


if __name__ == "__main__":
    main()
