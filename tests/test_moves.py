"""Object moves by version, and loads in which single files fail."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dockyard.operators.rows import listing_units
from dockyard.plans import store as stored
from dockyard.plans.curate import gated, zone
from dockyard.sinks.moves import move_objects, object_places, version_path
from dockyard.sinks.tables import TableStore
from dockyard.specs import ORDERS
from tests.conftest import scale_folder

KEY = "raw/orders/o.csv"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def put(root, path, text, hours):
    """Write a made-up object that was last changed so many hours after START."""
    target = os.path.join(root, "bucket", path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as file:
        file.write(text)
    changed = int((START.timestamp() + hours * 3600) * 1e9)
    os.utime(target, ns=(changed, changed))


def text_at(root, path):
    target = os.path.join(root, "bucket", path)
    return open(target).read() if os.path.exists(target) else None


@pytest.fixture
def plan(spark):
    """A bad first version goes to the rejected files, a good second one to the archive."""
    rows = [(1, "bucket", KEY, START, "invalid_schema", "rejected/invalid_schema/o.csv"),
            (2, "bucket", KEY, START + dt.timedelta(hours=1), "loaded", f"archived/{KEY}")]
    return spark.createDataFrame(rows, "file_id bigint, bucket string, object_key string, landed_at timestamp, reason string, destination string")


def test_a_bad_version_does_not_take_the_good_one_with_it(plan):
    root, journal = tempfile.mkdtemp(), tempfile.mkdtemp()
    put(root, KEY, "good", 1)
    rejected = move_objects(plan.filter("file_id = 1"), root, journal).first()
    assert (rejected["moved"], rejected["move_error"]) == (False, "replaced by another version")
    assert text_at(root, KEY) == "good"
    assert move_objects(plan.filter("file_id = 2"), root, journal).first()["moved"]
    assert text_at(root, f"archived/{KEY}") == "good" and text_at(root, KEY) is None
    places = {row["file_id"]: (row["location"], row["moved"]) for row in object_places(plan, journal).collect()}
    assert places == {1: (KEY, False), 2: (f"archived/{KEY}", True)}


def test_replaced_versions_move_from_where_the_bucket_keeps_them(plan):
    root, journal = tempfile.mkdtemp(), tempfile.mkdtemp()
    put(root, version_path(KEY, int(START.timestamp() * 1000)), "bad", 0)
    put(root, KEY, "good", 1)
    assert move_objects(plan, root, journal, run="one").filter("moved").count() == 2
    assert text_at(root, "rejected/invalid_schema/o.csv") == "bad" and text_at(root, f"archived/{KEY}") == "good"
    # A repetition of the same run finds everything moved; another run finds nothing to move.
    assert move_objects(plan, root, journal, run="one").filter("moved").count() == 2
    assert move_objects(plan, root, journal, run="two").filter("moved").count() == 0


@pytest.fixture
def landing(spark):
    z = zone(spark, scale_folder("odd"))
    return z, listing_units(gated(z), ORDERS)


@pytest.mark.parametrize("named", [True, False], ids=["named", "searched"])
def test_a_failing_file_does_not_stop_the_others(spark, landing, named):
    z, units = landing
    files = [row["unit"] for row in units.orderBy("unit_order").collect()]
    broken = files[1]

    def fail(part):
        if part.filter(F.col("unit") == broken).count():
            raise stored.FailedUnits({broken: "unreadable"}) if named else ValueError("unreadable")

    some, others = (TableStore(spark, tempfile.mkdtemp()) for _ in range(2))
    counts = stored.load_isolated(some, z, ORDERS, units, fail)
    errors = {row["unit"]: row["error"] for row in counts.collect()}
    assert set(errors) == set(files)
    assert {unit for unit, error in errors.items() if error} == {broken} and "unreadable" in errors[broken]
    stored.load(others, z, ORDERS, units.filter(F.col("unit") != broken))
    assert sorted(some.read(ORDERS).collect(), key=repr) == sorted(others.read(ORDERS).collect(), key=repr)


def test_rejects_are_not_found_again_after_a_failure(spark, landing, monkeypatch):
    z, units = landing
    broken, written, write = units.orderBy("unit_order").first()["unit"], [], TableStore.write_rejects
    monkeypatch.setattr(TableStore, "write_rejects", lambda *given: (written.append(1), write(*given)))

    def fail(part):
        if part.filter(F.col("unit") == broken).count():
            raise stored.FailedUnits({broken: "unreadable"})

    store = TableStore(spark, tempfile.mkdtemp())
    counts = stored.load_isolated(store, z, ORDERS, units, fail)
    assert counts.filter("error is null").count() == units.count() - 1 and len(written) == 1


def test_too_many_failures_stop_the_load(spark, landing):
    z, units = landing

    def fail(part):
        raise OSError("no space left")

    with pytest.raises(OSError):
        stored.load_isolated(TableStore(spark, tempfile.mkdtemp()), z, ORDERS, units, fail, most_failures=1)


def tasks_that_wrote(folder):
    """The numbers of the tasks that wrote the data files below a folder."""
    return {name.split("-")[1] for _, _, names in os.walk(folder) for name in names if name.startswith("part-")}


def test_many_small_files_are_shared_out_among_tasks(spark):
    """The rejected rows and objects are made up."""
    store, files = TableStore(spark, tempfile.mkdtemp()), spark.range(40)
    store.write_rejects(files.selectExpr("id as file_id", "0 as sheet_index", "1 as row_no", "'{\"n\":1}' as record"), ORDERS)
    assert store.read_rejects(ORDERS).count() == 40 and len(tasks_that_wrote(store.reject_path(ORDERS))) > 1
    store.remove_rejects(ORDERS, F.lit(True))
    assert store.read_rejects(ORDERS).count() == 0 and len(tasks_that_wrote(store.reject_path(ORDERS))) > 1


def test_moves_are_shared_out_among_tasks(spark):
    """The objects are made up."""
    root, journal = tempfile.mkdtemp(), tempfile.mkdtemp()
    for number in range(40):
        put(root, f"raw/{number}", "text", 0)
    plan = spark.range(40).select(
        F.col("id").alias("file_id"), F.lit("bucket").alias("bucket"), F.concat(F.lit("raw/"), "id").alias("object_key"),
        F.lit(START).alias("landed_at"), F.lit("loaded").alias("reason"), F.concat(F.lit("archived/raw/"), "id").alias("destination"))
    assert move_objects(plan, root, journal, run="one").filter("moved").count() == 40
    assert len(tasks_that_wrote(f"{journal}/run=one/done")) > 1
