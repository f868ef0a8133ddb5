"""Round trips through real files: listing, the Parquet sink, incremental and streaming jobs."""

import datetime as dt
import os
import shutil
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.operators import audit
from payprep.plans import cleaning, jobs
from payprep.schema import CLEAN_COLUMNS, TRANSACTION_SCHEMA
from payprep.sources import catalog, files, sinks
from payprep.sources.parsing import typed_rows
from payprep.streaming import incremental, stream_audit, stream_clean

HEADER = "transaction_id,tx_datetime,customer_id,terminal_id,tx_amount,tx_time_seconds,tx_time_days,tx_fraud,tx_fraud_scenario"
PAYMENT_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def day_lines(day: str, n: int, start: int) -> str:
    """A daily file of made-up transactions, with one outlier amount and one NULL customer."""
    rows = [HEADER]
    for i in range(n):
        amount = 100000.0 if i == 3 else 10.0 + i
        customer = "" if i == 5 else str(100 + i % 7)
        rows.append(f"{start + i},{day} 10:{i % 60:02d}:00,{customer},{i % 5},{amount},{i * 60},0,{i % 2},0")
    return "\n".join(rows) + "\n"


def write_file(folder, name, text, mtime=None):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def test_listing_classifies_objects(spark, scratch):
    write_file(scratch, "gw/2021-06-01.txt", day_lines("2021-06-01", 5, 1))
    write_file(scratch, "gw/2021-06-31.txt", day_lines("2021-06-31", 5, 10))
    write_file(scratch, "gw/train.csv", "customer_id,label\n1,0\n")
    write_file(scratch, "gw/2021-07-30.txt.part", "partial")
    listing = catalog.list_objects(spark, scratch)
    batches = {r["source_file"]: r["batch_date"] for r in catalog.list_batches(listing).collect()}
    assert batches == {"2021-06-01.txt": dt.date(2021, 6, 1), "2021-06-31.txt": None, "2021-07-30.txt.part": dt.date(2021, 7, 30)}
    reasons = {os.path.basename(r["path"]): r["reason"] for r in catalog.rejected_files(listing).collect()}
    assert reasons == {"2021-06-31.txt": "bad_date", "train.csv": "excluded", "2021-07-30.txt.part": "bad_name"}
    rows = files.read_batches(spark, scratch)
    assert {r["source_file"] for r in rows.collect()} == {"gw/2021-06-01.txt"}


def test_sink_replaces_only_processed_dates(spark, scratch):
    src = os.path.join(scratch, "in")
    write_file(src, "2021-06-01.txt", day_lines("2021-06-01", 8, 1))
    write_file(src, "2021-06-02.txt", day_lines("2021-06-02", 8, 100))
    out = os.path.join(scratch, "out")
    rows = files.read_batches(spark, src)
    sinks.write_batches(rows, out)
    # A later run processes 2021-06-02 again, and now it has no rows; 2021-06-01 is not processed.
    emptied = sinks.write_batches(rows.where(F.lit(False)), out, batches=[dt.date(2021, 6, 2)])
    assert emptied == [dt.date(2021, 6, 2)]
    back = sinks.read_written(spark, out, CLEAN_COLUMNS)
    counts = {r["batch_date"]: r["count"] for r in back.groupBy("batch_date").count().collect()}
    assert counts == {dt.date(2021, 6, 1): 8}
    part = os.path.join(out, "batch_date=2021-06-01")
    assert len([n for n in os.listdir(part) if n.endswith(".parquet")]) == 1


def test_verification_spots_a_difference(spark, scratch):
    src = os.path.join(scratch, "in")
    write_file(src, "2021-06-01.txt", day_lines("2021-06-01", 8, 1))
    rows = files.read_batches(spark, src)
    out = os.path.join(scratch, "out")
    sinks.write_batches(rows, out)
    back = sinks.read_written(spark, out, CLEAN_COLUMNS)
    assert [r["matches"] for r in sinks.compare_batches(rows, back).collect()] == [True]
    altered = back.withColumn("tx_amount", F.col("tx_amount") + 1)
    assert [r["matches"] for r in sinks.compare_batches(rows, altered).collect()] == [False]


def test_incremental_resumes_and_never_repeats(spark, scratch):
    watch, out, cp = (os.path.join(scratch, x) for x in ("watch", "out", "cp"))
    write_file(watch, "gw/2021-06-01.txt", day_lines("2021-06-01", 10, 1), mtime=1_000_000)
    write_file(watch, "gw/2021-06-02.txt", day_lines("2021-06-02", 10, 100), mtime=1_000_100)
    first = incremental.run_incremental(spark, watch, out, cp)
    write_file(watch, "gw/2021-06-03.txt", day_lines("2021-06-03", 10, 200), mtime=1_000_200)
    second = incremental.run_incremental(spark, watch, out, cp)
    third = incremental.run_incremental(spark, watch, out, cp)
    assert (first, second, third) == (20, 10, 0)
    result = incremental.read_incremental_output(spark, out)
    expected = cleaning.clean_capped(files.read_batches(spark, watch), by=["source_file"]).select(*CLEAN_COLUMNS)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def _payment_rows(spark, days):
    rows = []
    for d, day in enumerate(days):
        for i in range(40):
            amount = float("nan") if i == 7 else 5.0 + i + (5000.0 if i == 11 else 0.0)
            rows.append((d * 1000 + i, f"{day} 01:{i:02d}:00", 10 + i % 3, i % 4, amount, 86400 * (60 + d) + i, 60 + d, 0, 0, f"{day}.txt"))
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


def _parts(spark, df, folder, n):
    df.repartition(n).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_stream_clean_equals_batch_job(spark, scratch):
    days = ["2021-06-01", "2021-06-02", "2021-06-05"]
    payments = _payment_rows(spark, days)
    parts = _parts(spark, payments, os.path.join(scratch, "parts"), 4)
    watch, out, state = (os.path.join(scratch, x) for x in ("watch", "out", "state"))
    os.makedirs(watch)
    for p in parts[:2]:
        shutil.copy(p, watch)
    source = spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(watch)
    assert stream_clean.run_stream_clean(spark, source, state, out) == []
    assert not os.path.exists(out)  # half of every day has arrived, though later days have too
    for p in parts[2:]:
        shutil.copy(p, watch)
    source = spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(watch)
    closed = [dt.date(2021, 6, 2)]
    assert stream_clean.run_stream_clean(spark, source, state, out, closed=closed) == closed
    assert sorted(stream_clean.run_stream_clean(spark, source, state, out, finished=True)) == [dt.date(2021, 6, 1), dt.date(2021, 6, 5)]
    result = sinks.read_written(spark, out, CLEAN_COLUMNS)
    from payprep.sources.tables import with_batch_date

    expected = cleaning.clean_capped(with_batch_date(payments)).select(*CLEAN_COLUMNS)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_stream_audit_equals_batch_audit(spark, scratch):
    days = ["2021-06-01", "2021-06-02"]
    payments = _payment_rows(spark, days)
    parts = _parts(spark, payments, os.path.join(scratch, "parts"), 3)
    watch, state = os.path.join(scratch, "watch"), os.path.join(scratch, "state")
    os.makedirs(watch)
    shutil.copy(parts[0], watch)
    source = spark.readStream.schema(PAYMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(watch)
    stream_audit.run_stream_audit(spark, source, state)
    assert stream_audit.compact(spark, state) is not None
    assert stream_audit.compact(spark, state) is None
    for p in parts[1:]:
        shutil.copy(p, watch)
    stream_audit.run_stream_audit(spark, source, state)
    stream_audit.run_stream_audit(spark, source, state)
    from payprep.sources.tables import with_batch_date

    expected = audit.audit_findings(with_batch_date(payments))
    result = stream_audit.stream_audit_findings(spark, state)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_salted_writer_spreads_each_batch(spark, scratch):
    src = os.path.join(scratch, "in")
    write_file(src, "2021-06-01.txt", day_lines("2021-06-01", 60, 1))
    rows = files.read_batches(spark, src)
    out = os.path.join(scratch, "out")
    sinks.write_batches(rows, out, files_per_batch=3)
    part = os.path.join(out, "batch_date=2021-06-01")
    assert 2 <= len([n for n in os.listdir(part) if n.endswith(".parquet")]) <= 3
    assert sinks.read_written(spark, out, CLEAN_COLUMNS).count() == 60


def test_replayed_micro_batches_change_nothing(spark, scratch):
    """A micro-batch run again after a failure (same id, same rows) rewrites only its own output."""
    from payprep.sources.tables import with_batch_date

    payments = _payment_rows(spark, ["2021-06-01", "2021-06-02"])
    state_audit = os.path.join(scratch, "audit")
    stream_audit.audit_partials(payments, 0, state_audit)
    stream_audit.audit_partials(payments, 0, state_audit)
    expected = audit.audit_findings(with_batch_date(payments))
    result = stream_audit.stream_audit_findings(spark, state_audit)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0

    state_rows, out = os.path.join(scratch, "rows"), os.path.join(scratch, "out")
    stream_clean.stage_rows(payments, 0, os.path.join(state_rows, "rows"))
    stream_clean.stage_rows(payments, 0, os.path.join(state_rows, "rows"))
    stream_clean.emit_complete(spark, state_rows, out, finished=True)
    stream_clean.emit_complete(spark, state_rows, out, finished=True)
    clean = sinks.read_written(spark, out, CLEAN_COLUMNS)
    expected_clean = cleaning.clean_capped(with_batch_date(payments)).select(*CLEAN_COLUMNS)
    assert clean.exceptAll(expected_clean).count() == 0 and expected_clean.exceptAll(clean).count() == 0


def test_replayed_file_batch_changes_nothing(spark, scratch):
    watch, out = os.path.join(scratch, "watch"), os.path.join(scratch, "out")
    write_file(watch, "gw/2021-06-01.txt", day_lines("2021-06-01", 10, 1))
    lines = files.file_lines(spark.read, watch, files.DAILY_GLOB)
    assert incremental.clean_files_batch(lines, out) == 10
    incremental.clean_files_batch(lines, out)
    result = incremental.read_incremental_output(spark, out)
    expected = cleaning.clean_capped(files.read_batches(spark, watch), by=["source_file"]).select(*CLEAN_COLUMNS)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_every_line_after_the_first_and_exact_keys(spark, scratch):
    """Line 1 may be blank or data, and keys may hold characters that URIs encode."""
    day = day_lines("2021-06-01", 6, 1).splitlines(keepends=True)
    watch, out, cp = (os.path.join(scratch, x) for x in ("watch", "out", "cp"))
    keys = {"gw 1+a%20/2021-06-01.txt": "".join(["\n", *day[1:]]), "gw/2021-06-01.txt": "".join(day[1:]), "gw/2021-06-02.txt": "".join([*day[:2], " \t\n", *day[2:]])}
    for key, text in keys.items():
        write_file(watch, key, text)
    counts = {r["source_file"]: r["count"] for r in files.read_batches(spark, watch).groupBy("source_file").count().collect()}
    assert counts == dict(zip(keys, (6, 5, 6), strict=True))
    typed = {r["file_key"] for r in files.read_csv_typed(spark, watch).select("file_key").distinct().collect()}
    assert typed == set(keys)
    assert incremental.run_incremental(spark, watch, out, cp, max_files_per_trigger=1) == 17
    assert {r["source_file"] for r in incremental.read_incremental_output(spark, out).collect()} == set(keys) - {"gw/2021-06-02.txt"}


def test_jobs_over_files_that_share_a_date(spark, scratch):
    src, out, some = (os.path.join(scratch, x) for x in ("in", "out", "some"))
    for gateway, factor in (("gw-a", "1"), ("gw-b", "9")):  # the amounts of one gateway are far above the other's
        write_file(src, f"{gateway}/2021-06-01.txt", day_lines("2021-06-01", 30, 1).replace(",10:", f",{factor}0:").replace(".0,", f"{factor}.0,"))
    write_file(src, "gw-a/2021-06-02.txt", day_lines("2021-06-02", 8, 500))
    write_file(src, "gw-a/2021-06-03.txt", HEADER + "\n")
    result = jobs.run_clean_capped(spark, src, out)
    assert len(result.batches) == 3 and result.emptied == [dt.date(2021, 6, 3)]
    expected = cleaning.clean_capped(files.read_batches(spark, src), by=["source_file"]).select(*CLEAN_COLUMNS)
    written = sinks.read_written(spark, out, CLEAN_COLUMNS)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0

    names = spark.createDataFrame([("2021-06-02.txt",), ("2021-06-02.txt",), ("2021-06-01.txt ",), ("2021-08-01.txt",)], "file_name string")
    assert jobs.run_clean_manifest_files(spark, src, names, some) == ["2021-06-01.txt ", "2021-08-01.txt"]
    assert {r["source_file"] for r in sinks.read_written(spark, some, CLEAN_COLUMNS).collect()} == {"gw-a/2021-06-02.txt"}


def test_chosen_files_only(spark, scratch):
    for day in ("2021-06-01", "2021-06-02", "2021-06-03"):
        write_file(scratch, f"gw/{day}.txt", day_lines(day, 4, 1))
    read = lambda **chosen: {r["source_file"][3:13] for r in files.read_batches(spark, scratch, **chosen).collect()}
    assert read(names=["2021-06-02.txt", " 2021-06-01.txt", "2021-07-01.txt"]) == {"2021-06-02"}
    assert read(first=2) == {"2021-06-01", "2021-06-02"}
    assert read(names=["2021-06-02.txt", "2021-06-03.txt"], first=1) == {"2021-06-02"}


def test_daily_files_are_read_once(spark, scratch):
    """Later reads of the rows don't open the files again."""
    write_file(scratch, "2021-06-01.txt", day_lines("2021-06-01", 6, 1))
    rows = files.read_batches(spark, scratch)
    write_file(scratch, "2021-06-01.txt", day_lines("2021-06-01", 9, 1))
    assert rows.count() == 6


def test_many_small_files_share_a_micro_batch(spark, scratch):
    watch, out, cp = (os.path.join(scratch, x) for x in ("watch", "out", "cp"))
    for i in range(101):
        write_file(watch, f"gw{i}/2021-06-01.txt", day_lines("2021-06-01", 1, i))
    assert incremental.run_incremental(spark, watch, out, cp) == 101
    assert [n for n in os.listdir(os.path.join(cp, "commits")) if n.isdigit()] == ["0"]


def test_a_large_batch_is_written_by_several_tasks(spark, scratch):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.xxhash64("id").alias("value"), F.lit("a").alias("batch"))
        sinks.write_batches(rows, scratch, by="batch")
    finally:
        spark.conf.set(name, before)
    assert len([n for n in os.listdir(os.path.join(scratch, "batch=a")) if n.endswith(".parquet")]) > 1
    assert sinks.read_written(spark, scratch).distinct().count() == 200_000


def test_header_lines_are_left_out_without_shuffling_the_lines(spark, scratch):
    """Also when Spark estimates the files' first lines as too large to send to every task."""
    write_file(scratch, "2021-06-01.txt", day_lines("2021-06-01", 6, 1))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = files.read_csv_typed(spark, scratch)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_parsing_is_compiled_by_the_jvm(spark):
    """The JVM only interprets methods of more than 8,000 bytes of code."""
    lines = spark.createDataFrame([("1,2021-06-01 00:00:00,2,3,4.5,6,7,0,0", "a")], "line string, file_key string")
    plan = typed_rows(lines, keep=["file_key"])._jdf.queryExecution().executedPlan()
    parts = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package").codegenStringSeq(plan)
    assert parts.size() > 0
    assert max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) <= 8000


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(found.length()) if (name := found.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    assert sinks.stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counts").count() == 10
    ends = time.monotonic() + 20
    while any(name.endswith(".data") for name in shuffled() - before) and time.monotonic() < ends:
        time.sleep(0.2)
    # Counting the stored rows shuffles one number per task, in a shuffle of its own.
    assert len({name.split("_")[1] for name in shuffled() - before}) <= 1
