"""People and label updates delivered in parts, updates late: the labels are those of the batch job."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.plans import people_sql
from rivulet.plans.people import labels_in_force
from rivulet.operators.records import parse_person_lines, valid
from rivulet.sources.tables import SCHEMAS
from rivulet.streaming import jobs
from tests.compare import assert_same

START = dt.datetime(2026, 11, 1)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_matches_duckdb(spark, scale_dirs):
    for folder in scale_dirs:
        assert_same(jobs.gender_lookup_stream(spark, folder), people_sql.GENDER_LOOKUP_STREAM_SQL, folder)


@pytest.mark.parametrize("wait,waiting", [("1 hour", 1), ("10 minutes", 1)])
def test_updates_that_arrive_late_still_count(spark, tmp_path, wait, waiting):
    # Made-up people and labels: (delivery, minute of arrival, code) and (delivery, minute of publication, code, label).
    people = [(0, 1, 1), (0, 5, 1), (0, 5, 2), (1, 30, 1), (1, 31, 9), (2, 40, 2), (2, 300, 1)]
    updates = [(0, 0, 1, "a"), (1, 4, 1, "b"), (1, 5, 2, "c"), (1, 20, 1, "d"), (2, 35, 2, "e"), (2, 200, 1, "f")]
    persons = [(n, at(minute), f"{n} name{n} {code} town") for n, (_, minute, code) in enumerate(people)]
    labels = [(code, label, n, at(minute)) for n, (_, minute, code, label) in enumerate(updates)]
    run = f"file://{tmp_path}/run"

    def stream(name: str):
        (tmp_path / name).mkdir(exist_ok=True)
        return spark.readStream.schema(SCHEMAS[name]).parquet(f"file://{tmp_path}/{name}/*")

    for delivery in range(3):
        for name, rows, source in (("person_lines", persons, people), ("gender_codes", labels, updates)):
            now = [row for row, (when, *_) in zip(rows, source) if when == delivery]
            spark.createDataFrame(now, SCHEMAS[name]).coalesce(1).write.parquet(f"file://{tmp_path}/{name}/{delivery}")
        jobs.run_gender_lookup_stream(stream("person_lines"), stream("gender_codes"), run, longest_wait=wait)

    expected = labels_in_force(valid(parse_person_lines(spark.createDataFrame(persons, SCHEMAS["person_lines"]))),
                               spark.createDataFrame(labels, SCHEMAS["gender_codes"])).select("line_no", "gender").collect()
    found = jobs.labelled_people(spark, run, ended=True).select("line_no", "gender").collect()
    assert sorted(found) == sorted(expected)
    assert dict(found) == {0: "a", 1: "b", 2: "c", 3: "d", 4: "o", 5: "e", 6: "f"}
    assert jobs.labelled_people(spark, run).count() == len(people) - waiting
