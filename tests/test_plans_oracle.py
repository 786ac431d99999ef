"""Each job over the project tables equals its SQL, run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same
from tablecraft.plans import  people \
    


AS_OF = dt.datetime(2024, 5, 17, 13, 45, 30, tzinfo=dt.timezone.utc)


def test_people_clean_matches_sql(spark, sf001, duck):
    df = people.people_clean(spark, sf001, as_of=AS_OF)
    # Rows tie on name, so compare as sets and check the order separately.
    assert_same(df, duck, people.people_clean_sql(AS_OF))
    names = [r["name"] for r in df.select("name").collect()]
    keyed = [(n is not None, (n or "").encode()) for n in names]
    assert keyed == sorted(keyed)
