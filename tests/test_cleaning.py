import pytest

from tablefit.operators.clean import parse_listings
from tablefit.operators.impute import impute, impute_lazily, value_counts
from tablefit.sources.tables import LISTING_SCHEMA, read_listings

COLS = [f.name for f in LISTING_SCHEMA.fields]


def row(s_no, name, **kw):
    """A listing row made up for the test; keyword arguments override its fields."""
    base = dict(s_no=s_no, Name=name, Location="Mumbai", Year=2015, Kilometers_Driven=50000, Fuel_Type="Petrol",
                Transmission="Manual", Owner_Type="First", Mileage="18.5 kmpl", Engine="1197 CC", Power="88.7 bhp",
                Seats=5.0, New_Price=None, Price=4.75)
    base.update(kw)
    return tuple(base[c] for c in COLS)


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("ISUZU", "Isuzu"), ("Mini", "Mini Cooper"), ("Land", "Land Rover")], "token string, brand string")


def parsed(spark, aliases, rows):
    return {r["s_no"]: r for r in parse_listings(spark.createDataFrame(rows, LISTING_SCHEMA), aliases).collect()}


def test_units_and_sentinels(spark, aliases):
    out = parsed(spark, aliases, [
        row(1, "Honda City ZX", Mileage="18.5 kmpl", Engine="1197 CC", Power="null bhp", Seats=0.0),
        row(2, "Honda City ZX", Mileage="26.6 km/kg", Engine="0.0 CC", Power="0.0 bhp"),
        row(3, "Honda City ZX", Mileage="0.0 kmpl", Engine="0 CC"),
        row(4, "Honda City ZX", Mileage="0.00 kmpl", Engine="12x CC"),
    ])
    assert (out[1]["Mileage"], out[1]["Engine"], out[1]["Power"], out[1]["Seats"]) == (18.5, 1197.0, None, None)
    assert (out[2]["Mileage"], out[2]["Engine"], out[2]["Power"]) == (26.6, None, 0.0)
    assert (out[3]["Mileage"], out[3]["Engine"]) == (None, 0.0)
    assert (out[4]["Mileage"], out[4]["Engine"]) == (0.0, None)


def test_new_price_parsing(spark, aliases):
    out = parsed(spark, aliases, [
        row(1, "Honda City ZX", New_Price="8.5 Lakh"),
        row(2, "Honda City ZX", New_Price="1.25 Cr"),
        row(3, "Honda City ZX", New_Price="5 lakh"),
        row(4, "Honda City ZX", New_Price=None),
        row(5, "Honda City ZX", New_Price="NA Lakh"),
        row(6, "Honda City ZX", New_Price="6.81 Lakh "),
    ])
    got = {k: out[k]["new_price_num"] for k in out}
    assert got[1] == 8.5 and got[2] == pytest.approx(125.0) and got[3] == 500.0
    assert got[4] is None and got[5] is None and got[6] == pytest.approx(681.0)


def test_names_brands_and_models(spark, aliases):
    out = parsed(spark, aliases, [
        row(1, "Land Rover Range Sport", Year=2015),
        row(2, "ISUZU MUX 4WD"),
        row(3, "Honda Solo"),
        row(4, None),
        row(5, "Maruti  Swift VXI"),
        row(6, "Škoda Octavia Style"),
    ])
    assert (out[1]["Brand"], out[1]["Model"], out[1]["Ageofcar"]) == ("Land Rover", "RoverRange", 6)
    assert (out[2]["Brand"], out[2]["Model"]) == ("Isuzu", "MUX4WD")
    assert 3 not in out and 4 not in out
    assert (out[5]["Brand"], out[5]["Model"]) == ("Maruti", "Swift")
    assert out[6]["Brand"] == "Škoda"


def test_cascade_uses_earlier_fills(spark, aliases):
    # Each level sees the fills of earlier levels; a global median closes the rest.
    rows = [
        row(1, "A x y 1", Year=2015, Engine="1000 CC"),
        row(2, "A x y 1", Year=2015, Engine=None),
        row(3, "A x y 1", Year=2015, Engine=None),
        row(4, "A x y 2", Year=2016, Engine="2001 CC"),
        row(5, "A x y 3", Year=2017, Engine=None),
        row(6, "B p q 1", Year=2015, Engine=None),
        row(7, "C r s 1", Year=2018, Engine="1197 CC"),
        row(8, "C r s 1", Year=2018, Engine="1198 CC"),
        row(9, "C r s 1", Year=2018, Engine=None),
    ]
    filled = {r["s_no"]: r["Engine"] for r in impute(parse_listings(spark.createDataFrame(rows, LISTING_SCHEMA), aliases)).collect()}
    assert filled == {1: 1000.0, 2: 1000.0, 3: 1000.0, 4: 2001.0, 5: 1000.0, 6: 1098.5, 7: 1197.0, 8: 1198.0, 9: 1197.5}


def test_null_key_skips_level_and_known_values_stay(spark, aliases):
    rows = [
        row(1, "A x y 1", Year=None, Power=None),
        row(2, "A x y 1", Year=2015, Power="100.0 bhp"),
        row(3, "A x y 1", Year=2015, Power="50.0 bhp"),
        row(4, "Z q r 1", Year=2015, Power="70.0 bhp", Seats=None),
    ]
    filled = {r["s_no"]: r for r in impute(parse_listings(spark.createDataFrame(rows, LISTING_SCHEMA), aliases)).collect()}
    assert filled[1]["Power"] == 75.0  # skipped (Name, Year); filled by (Brand, Model)
    assert (filled[2]["Power"], filled[3]["Power"]) == (100.0, 50.0)
    assert filled[4]["Seats"] == 5.0


def test_repeated_listings_are_found_without_sorting(spark, sf0001):
    listings = read_listings(spark, sf0001)
    assert "Sort" not in listings._jdf.queryExecution().executedPlan().toString()
    assert listings.count() == listings.select("s_no").distinct().count()


def test_gaps_filled_while_reading_are_the_same(spark, aliases):
    rows = [row(i, f"Honda City {i % 3}", Engine=None if i % 4 == 0 else f"{1000 + i} CC", Seats=None if i % 5 == 0 else 4.0, Year=2010 + i % 2) for i in range(40)]
    listings = parse_listings(spark.createDataFrame(rows, LISTING_SCHEMA), aliases)
    written = sorted(impute(listings).collect(), key=str)
    assert sum(r["Engine"] is None for r in written) == 0
    assert sorted(impute_lazily(listings).collect(), key=str) == written
    assert sorted(impute_lazily(listings, counts=value_counts(listings)).collect(), key=str) == written
