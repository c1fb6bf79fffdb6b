"""Each job's result equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from dockyard.plans import  intake, loads
from tests.conftest import assert_same_rows


EVENT_CASES = [
    ("route_files", intake.route_files, intake.ROUTE_FILES_SQL),
    ("parse_arrival_events", intake.parse_arrival_events, intake.PARSE_ARRIVAL_EVENTS_SQL),
    ("unmatched_events", intake.unmatched_events, intake.UNMATCHED_EVENTS_SQL),
    ("files_without_event", intake.files_without_event, intake.FILES_WITHOUT_EVENT_SQL),
    ("merge_actions", loads.merge_actions, loads.MERGE_ACTIONS_SQL),
    ("partition_moves", loads.partition_moves, loads.PARTITION_MOVES_SQL),
    ("reject_log", loads.reject_log, loads.REJECT_LOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", EVENT_CASES, ids=[c[0] for c in EVENT_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_and_change_jobs_match_reference_sql(spark, name, job, sql, scale):
    from tests.conftest import scale_folder

    folder = scale_folder(scale)
    assert_same_rows(job(spark, folder), folder, sql, columns_json=("record",) if name == "reject_log" else ())
