import pytest
from pyspark.sql import functions as F

from strata.plans import trips
from tests.compare import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extended_star_holds_each_trip_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = trips.extend_trip_star(spark, root).cache()
    check_against_sql(found.select("load_no", *trips.TRIP_COLUMNS), trips.EXTENDED_TRIPS_SQL, root, rel=0)
    assert found.select("trip_id").distinct().count() == found.count()
    for keys, id_name in trips.DIMENSIONS.values():
        members = found.select(*keys, id_name).distinct()
        assert members.count() == members.select(id_name).distinct().count() == members.select(*keys).distinct().count()


def test_later_loads_change_no_earlier_row(spark, data_dir, tmp_path):
    out, rows = str(tmp_path / "star"), trips._trips(spark, f"{data_dir}/sf0.001")
    early = rows.where(F.col(trips.PICKUP) < "2024-03-10")
    trips.create_growing_star(spark, out)
    trips.load_trips(spark, early, out)
    stored = lambda: {str(tuple(r)) for r in trips.growing_star_trips(spark, out).collect()}
    first = stored()
    trips.load_trips(spark, early, out)
    assert stored() == first
    trips.load_trips(spark, rows, out)
    both = stored()
    assert first < both and len(both) == rows.distinct().count()
    trips.load_trips(spark, rows, out)
    assert stored() == both
