"""Every query with reference SQL returns what the SQL returns.

The SQL avoids the Spark plans' shortcuts (cross join instead of the grid,
dense definitions instead of sparse sums), so agreement checks the plans.
Runs on the smallest scale and on the copy with nulls and repeated keys.
"""

from __future__ import annotations

import pytest

from nearbite.plans import catalog, runs
from nearbite.plans.reference import reference_names, reference_sql
from support import assert_frames_match, data_dir, duckdb_frame

# Law-of-cosines distances lose precision near zero; compare at 0.1 m.
LOOSE = {"restaurants_within_3km": 1e-4, "review_distance_km": 1e-4}
# Similarities are rounded to 6 decimals; a value on a rounding boundary may
# land on either side.
ROUNDED = {"user_similarity", "positive_similarity_edges", "similarity_asymmetry",
           "top_similar_users", "similarity_daily_update"}


def query(name):
    return getattr(catalog, name, None) or getattr(runs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    got = query(name)(spark, path).toPandas()
    want = duckdb_frame(reference_sql(name), path)
    atol = LOOSE.get(name, 1.1e-6 if name in ROUNDED else 1e-9)
    assert_frames_match(got, want, atol=atol)
