"""End-to-end jobs with their own outputs, plus a command line.

    python -m lendspark.plans.jobs batch --input <csv folder> --output <folder>
    python -m lendspark.plans.jobs stream --bootstrap-servers ... --topic ... --output ... --checkpoint ...
    python -m lendspark.plans.jobs backfill --bootstrap-servers ... --topic ... --offsets 0:10:10000 1:10:10000 --output ...
    python -m lendspark.plans.jobs archive --bootstrap-servers ... --topic ... --output ...
    python -m lendspark.plans.jobs publish --input <jsonl folder> --bootstrap-servers ... --topic ...
    python -m lendspark.plans.jobs export --source <parquet folder> --target <csv folder>
    python -m lendspark.plans.jobs calls --input <csv folder> --table <folder> --snapshot <folder>

Every job reads its inputs once, writes with replace or append semantics
stated per job, and takes all paths, endpoints and credentials as arguments.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.operators import calls as call_ops
from lendspark.operators import marts
from lendspark.operators.applications import clean_applications
from lendspark.operators.events import flatten_loan_events, offset_range
from lendspark.operators.lines import payload_stats
from lendspark.operators.quality import key_violations
from lendspark.schemas import CALL_COLUMNS, CALL_SCHEMA, CLEAN_SCHEMA
from lendspark.session import shared_dir
from lendspark.sources import keyed_table
from lendspark.sources.csv import read_applications_csv, read_csv, write_csv
from lendspark.sources.parquet import read_committed_parts, write_parquet

# Output folder names of the batch job.
BATCH_OUTPUTS = ("applications_cleaned", "agg_by_region_product", "agg_by_day", "agg_by_channel")


def run_batch(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Applications CSV -> cleaned detail and three marts, each replacing the previous run.

    The CSV is parsed and cleaned once into the detail Parquet; the marts are
    built from that Parquet (column-pruned, vectorized reads), not by
    re-parsing the CSV for each output.
    """
    detail_path = f"{output}/applications_cleaned"
    write_parquet(clean_applications(read_applications_csv(spark, input_path)), detail_path)
    detail = spark.read.schema(CLEAN_SCHEMA).parquet(detail_path)
    write_parquet(marts.agg_by_region_product(detail), f"{output}/agg_by_region_product")
    write_parquet(marts.agg_by_day(detail), f"{output}/agg_by_day")
    write_parquet(marts.agg_by_channel(detail), f"{output}/agg_by_channel")
    return detail


def run_quarantine(raw: DataFrame, output: str) -> tuple[str, str]:
    """Write usable rows and quarantined rows (with reason) in one pass; return the two table paths.

    Each row is tagged once and the tagged rows are written as one dataset
    partitioned by outcome, so the input is scanned once and no shuffle is
    needed: `<output>/outcome=usable` and `<output>/outcome=quarantine` are
    the two tables (the usable one carries an all-NULL `reason`).
    """
    from lendspark.operators.applications import quarantine_reason
    from lendspark.schemas import APPLICATION_COLUMNS
    tagged = raw.select(*APPLICATION_COLUMNS, quarantine_reason().alias("reason"))
    tagged = tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "usable").otherwise("quarantine"))
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(output)
    return f"{output}/outcome=usable", f"{output}/outcome=quarantine"


@dataclass
class CallLoadResult:
    violations: DataFrame
    loaded: bool
    checks: dict[str, DataFrame] | None = None


def snapshot_table(df: DataFrame, path: str) -> None:
    """One-off full copy to CSV part files with a header; no change capture."""
    write_csv(df, path)


def run_call_load(spark: SparkSession, rows: DataFrame, table_path: str, snapshot_path: str,
                  fail: bool = True) -> CallLoadResult:
    """Key check, then create-if-absent and load, five checks, and a CSV snapshot.

    With any NULL or repeated call_id across the table and the new rows,
    nothing is written; `fail` raises `KeyViolation` in that case.
    """
    shared_dir(spark)
    existing = keyed_table.read_or_empty(spark, table_path, CALL_SCHEMA)
    both = existing.select(*CALL_COLUMNS).unionByName(rows.select(*CALL_COLUMNS))
    violations = key_violations(both, "call_id").checkpoint()
    if not violations.isEmpty():
        if fail:
            keyed_table.require_clean(violations)
        return CallLoadResult(violations, False)
    keyed_table.create_if_absent(spark, table_path, CALL_SCHEMA)
    rows.select(*CALL_COLUMNS).write.mode("append").parquet(table_path)
    loaded = spark.read.schema(CALL_SCHEMA).parquet(table_path)
    checks = {
        "call_records_row_count": call_ops.row_count(loaded),
        "call_time_range": call_ops.call_time_range(loaded),
        "calls_by_region": call_ops.calls_by_region(loaded),
        "calls_by_status": call_ops.calls_by_status(loaded),
        "call_records_preview": call_ops.preview(loaded, 10),
    }
    snapshot_table(loaded, snapshot_path)
    return CallLoadResult(violations, True, checks)


def run_call_upsert(spark: SparkSession, updates: DataFrame, table_path: str, rejected_path: str) -> str:
    """Merge a batch into the call table; write ambiguous ids' rows to `rejected_path`.

    Rows rejected by earlier merges stay rejected, so a batch can be merged
    again. The per-key merge state is checkpointed once; the table is replaced
    straight from it. The rejected rows, which read the table and the earlier
    rejections, are checkpointed before either is replaced. Returns the table path.
    """
    shared_dir(spark)
    existing = spark.read.schema(CALL_SCHEMA).parquet(table_path)
    held = keyed_table.read_or_empty(
        spark, rejected_path, T.StructType([*CALL_SCHEMA.fields, T.StructField("source", T.StringType())]))
    merged, rejected = keyed_table.upsert(existing, updates, "call_id", CALL_COLUMNS, materialize=True, held=held)
    rejected = rejected.checkpoint()
    write_parquet(rejected, rejected_path)
    write_parquet(merged, table_path)
    return table_path


def run_strict_flatten(messages: DataFrame, output: str) -> tuple[str, str]:
    """Flatten well-formed messages and quarantine malformed ones; return both folder paths.

    Both outputs come from one parse: the decoded, parsed messages are
    persisted (spilling to disk as needed) for the two writes, then released.
    """
    from pyspark import StorageLevel
    from lendspark.operators.events import parse_for_strict_split, split_parsed
    parsed = parse_for_strict_split(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flat, quarantine = split_parsed(parsed)
        flat_path, quarantine_path = f"{output}/flat", f"{output}/quarantine"
        write_parquet(flat, flat_path)
        write_parquet(quarantine, quarantine_path)
    finally:
        parsed.unpersist()
    return flat_path, quarantine_path


def run_offset_backfill(messages: DataFrame, ranges, output: str) -> None:
    """Reflatten the messages of an offset range and append them to `output` in one job commit."""
    flatten_loan_events(offset_range(messages, ranges)).write.mode("append").parquet(output)


@dataclass
class PublishResult:
    messages: DataFrame
    invalid: DataFrame
    stats: DataFrame


# Rejected files whose names may be broadcast to every task.
MAX_BROADCAST_FILES = 100_000


def run_publish(spark: SparkSession, lines: DataFrame, outbox: str | None = None, report_dir: str | None = None,
                kafka: dict[str, str] | None = None, topic: str = "loan-events",
                max_broadcast_files: int = MAX_BROADCAST_FILES) -> PublishResult:
    """Validate every line first; publish the files with no invalid line; report the rest.

    Each line is checked once: the checked lines are persisted (spilling to
    disk as needed) for the report, the rejected-file list and the publish.
    The rejected files are counted and broadcast to the anti join when their
    number is within `max_broadcast_files`; beyond that the join shuffles.
    Messages go to Kafka when `kafka` options are given, else to a Parquet
    outbox in the Kafka record layout.
    """
    from pyspark import StorageLevel

    from lendspark.operators.lines import invalid_of, kept_lines, messages_of
    from lendspark.sources.topics import publish, publish_to_archive
    shared_dir(spark)
    checked = kept_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        invalid = invalid_of(checked).checkpoint()
        bad_files = invalid.select("file_name").distinct().checkpoint()
        side = F.broadcast(bad_files) if bad_files.count() <= max_broadcast_files else bad_files
        messages = messages_of(checked).join(side, "file_name", "left_anti").checkpoint()
    finally:
        checked.unpersist()
    if kafka:
        publish(messages, kafka, topic)
    elif outbox:
        publish_to_archive(messages, outbox, topic)
    # Counted from the checkpointed messages (a small extra pass). DataFrame.observe
    # would count during the write, but in this Spark version an observation left on
    # the session breaks later RDD-based jobs (MLlib) with a serialization error.
    stats = payload_stats(messages)
    if report_dir:
        write_parquet(invalid, f"{report_dir}/invalid_lines")
        write_parquet(stats, f"{report_dir}/stats")
    return PublishResult(messages, invalid, stats)


def run_export(spark: SparkSession, source: str, target: str, schema, single_file: bool = False) -> DataFrame:
    """Committed Parquet parts of `source` -> CSV dataset at `target`, in one file if asked.

    The report of rows, columns, names and MiB is written beside it, to
    `<target>_report`, and returned.
    """
    from lendspark.sources.csv import export_summary
    write_csv(read_committed_parts(spark, source, schema), target, single_file)
    write_parquet(export_summary(spark, target), f"{target}_report")
    return spark.read.parquet(f"{target}_report")


def _offset_range(text: str) -> tuple[int, int, int]:
    partition, start, end = map(int, text.split(":"))
    return partition, start, end


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendspark.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    b = sub.add_parser("batch")
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    s = sub.add_parser("stream")
    f = sub.add_parser("backfill", help="flatten a range of offsets again into a plain Parquet folder")
    a = sub.add_parser("archive", help="add the topic's messages to an archive of it, each once")
    p = sub.add_parser("publish")
    for q in (s, f, a, p):
        q.add_argument("--bootstrap-servers", required=True)
        q.add_argument("--topic", required=True)
        q.add_argument("--username")
        q.add_argument("--password")
        q.add_argument("--ssl-truststore", help="truststore file, or a PEM file with the certificate authority")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--starting-offsets", default="earliest")
    s.add_argument("--max-offsets-per-trigger", type=int, default=200_000)
    f.add_argument("--offsets", required=True, nargs="+", type=_offset_range, metavar="PARTITION:START:END",
                   help="per partition its first offset and the one after its last")
    f.add_argument("--output", required=True)
    a.add_argument("--output", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--report", required=True)
    e = sub.add_parser("export")
    e.add_argument("--source", required=True)
    e.add_argument("--target", required=True)
    e.add_argument("--single-file", action="store_true")
    c = sub.add_parser("calls")
    c.add_argument("--input", required=True)
    c.add_argument("--table", required=True)
    c.add_argument("--snapshot", required=True)
    return parser


def run_command(spark: SparkSession, argv: list[str] | None = None) -> None:
    """Run the job that the command line names in an existing session."""
    from lendspark.sources.topics import kafka_options, read_topic, read_topic_range, read_whole_topic
    from lendspark.streaming.events import flatten_to_parquet

    args = _parser().parse_args(argv)
    if args.job in ("stream", "backfill", "archive", "publish"):
        opts = kafka_options(args.bootstrap_servers, args.username, args.password, truststore=args.ssl_truststore)
    if args.job == "batch":
        run_batch(spark, args.input, args.output)
    elif args.job == "backfill":
        start, end = ({r[0]: r[i] for r in args.offsets} for i in (1, 2))
        messages = read_topic_range(spark, opts, args.topic, start, end)
        run_offset_backfill(messages, {p: (start[p], end[p]) for p in start}, args.output)
    elif args.job == "archive":
        from lendspark.plans.topic_archive import archive_messages
        archive_messages(read_whole_topic(spark, opts, args.topic), args.output)
    elif args.job == "stream":
        stream = read_topic(spark, opts, args.topic, args.starting_offsets, args.max_offsets_per_trigger)
        flatten_to_parquet(stream, args.output, args.checkpoint)
    elif args.job == "publish":
        from lendspark.sources.text import read_lines
        result = run_publish(spark, read_lines(spark, args.input), report_dir=args.report,
                             kafka=opts, topic=args.topic)
        result.stats.show(truncate=False)
    elif args.job == "export":
        run_export(spark, args.source, args.target, None, args.single_file).show(truncate=False)
    elif args.job == "calls":
        rows = read_csv(spark, args.input, CALL_SCHEMA)
        result = run_call_load(spark, rows, args.table, args.snapshot)
        for name, df in (result.checks or {}).items():
            print(name)
            df.show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point: one job in its own session."""
    from lendspark.session import build_session
    _parser().parse_args(argv)  # wrong arguments end here, before a session starts
    spark = build_session("lendspark")
    try:
        run_command(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
