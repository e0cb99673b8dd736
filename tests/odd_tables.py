"""Small test tables with edge cases that jobs must handle. All added rows are synthetic."""

import datetime as dt
import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "store_sales": ("id", "sale_date", "store_nbr", "family", "loaded_at"),
    "forecast_requests": ("id", "sale_date", "store_nbr", "family"),
    "holiday_events": ("holiday_date", "holiday_type", "locale", "transferred"),
    "flu_weeks": ("region_id", "week_start"),
    "houses": ("house_id", "dataset"),
    "taxi_rides": ("ride_id",),
    "credit_applications": ("application_id", "applied_at"),
    "hotel_bookings": ("booking_id",),
    "wine_samples": ("sample_id",),
    "census_lines": ("line_id", "dataset", "file_name", "line_no", "raw_line"),
    "forum_comments": ("comment_id", "posted_at"),
    "image_files": ("image_id", "file_path"),
    "identity_terms": ("term_id",),
}
TABLES_ALLOWING_DUPLICATES = (
    "store_sales",
    "holiday_events",
    "flu_weeks",
    "taxi_rides",
    "forum_comments",
)

_FIRST_NEW_ID = 9_000_000


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Write shuffled table copies with nulls, non-finite values, edge cases and duplicate-row skew."""
    rng = random.Random(7)
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = list({repr(row): row for row in table.to_pylist()}.values())
        template = next(row for row in rows if None not in row.values()).copy()
        for row in rows:
            for column, value in row.items():
                if column not in non_null_columns and rng.random() < 0.01:
                    non_finite = (
                        [math.nan, math.inf, -math.inf]
                        if isinstance(value, float)
                        else []
                    )
                    row[column] = rng.choice([None, *non_finite])
        key_column = table.column_names[0]
        for row_id, overrides in enumerate(
            _EDGE_CASE_GENERATORS[name](), start=_FIRST_NEW_ID
        ):
            rows.append({**template, key_column: row_id, **overrides})
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += [rows[5]] * (len(rows) // 2)
        rng.shuffle(rows)
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    shutil.copyfile(
        f"{source_dir}/base_filters.parquet", target_dir / "base_filters.parquet"
    )


def write_empty_tables(source_dir: str, target_dir: Path) -> None:
    for name in (*NON_NULL_COLUMNS, "base_filters"):
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


def _sales_edge_cases():
    def make_row(family, days_ago, sales, promotion=0):
        date = dt.date(2017, 8, 15) - dt.timedelta(days_ago)
        return dict(
            store_nbr=0,
            family=family,
            sale_date=date,
            sales=sales,
            onpromotion=promotion,
        )

    yield from (make_row("Flat", days_ago, 3.0, 2) for days_ago in range(420))
    yield from (
        make_row("FLAT", days_ago, 500.0 - days_ago, days_ago % 5)
        for days_ago in range(130)
    )
    yield from (
        make_row(' a.b,"c"\n`é` ', days_ago, float(days_ago % 3))
        for days_ago in (0, 1, 2, 3000, 3001)
    )
    yield from (make_row("never sold", days_ago, None) for days_ago in range(5))
    yield make_row("", 10, 1.0)
    yield make_row("corrected to null", 4, 7.0)
    yield make_row("corrected to null", 4, None)
    yield make_row("corrected badly", 4, 7.0)
    yield make_row("corrected badly", 4, 8.0, -1)


def _request_edge_cases():
    for family, day in (
        ("Flat", 15),
        ("Flat", 16),
        ("Flat", 31),
        ("flat", 20),
        ("", 20),
    ):
        yield dict(store_nbr=0, family=family, sale_date=dt.date(2017, 8, day))
    yield dict(store_nbr=0, family="Flat", sale_date=dt.date(2017, 9, 1))


def _holiday_edge_cases():
    for name, locale in (
        ("Twin A", "National"),
        ("Twin B", "Regional"),
        ("Quiet", "national"),
    ):
        yield dict(holiday_date=dt.date(2017, 5, 9), description=name, locale=locale)


def _flu_edge_cases():
    def make_row(region_id, offset_days, visits):
        start = dt.date(2008, 1, 7) + dt.timedelta(offset_days)
        return dict(region_id=region_id, week_start=start, flu_visits=visits)

    yield from (make_row(-1, 7 * week, 0) for week in range(170))
    yield from (make_row(-2, 7 * week, week) for week in range(3))
    # A region that reports on Mondays and on Thursdays.
    yield from (
        make_row(-3, days, days * days % 89)
        for days in range(420)
        if days % 7 in (0, 3)
    )


def _house_edge_cases():
    yield dict(dataset="other", roof="only elsewhere", lot_area=10**9)
    yield dict(dataset="test", zoning="only in test", roof="", basement_sf=None)
    yield dict(
        dataset="train", builder="\U0001f3e0 Homes", basement_sf=-0.0, sale_price=1e5
    )
    yield dict(
        dataset="train", builder="～ Homes", basement_sf=0.0, sale_price=math.nan
    )


def _ride_edge_cases():
    base_row = dict(
        pickup_longitude=-73.95, pickup_latitude=40.75, dropoff_longitude=-73.96
    )
    yield from (
        dict(base_row, dropoff_latitude=40.76, fare_amount=5.0 + fare)
        for fare in range(200)
    )
    yield dict(base_row, dropoff_latitude=40.8)
    yield dict(base_row, dropoff_latitude=40.76, fare_amount=0.0)


def _application_edge_cases():
    yield from (
        dict(bureau_score=score)
        for score in (0.0, 0.07, 0.11, 0.5, 0.99, 1.0, 1.5, -0.1)
    )
    yield dict(bureau_score=100 / 199, approved=2)
    yield dict(income=10**8, children=11, approved=1)
    yield dict(income=-(10**8), applied_at=dt.datetime(2016, 1, 3, 23, 59, 59))


def _booking_edge_cases():
    yield dict(arrival_date_month="may", meal="NA", is_canceled=7)
    yield dict(arrival_date_month="05", meal=None, adr=math.inf)
    yield from (dict(hotel=f"rare {number}") for number in range(8))


def _wine_edge_cases():
    yield from (dict(wine_style=style) for style in ("red", "white", "Red") * 4)
    yield dict(
        fixed_acidity=15.9, volatile_acidity=0.08, citric_acid=1.71, expected_quality=42
    )


def _census_edge_cases():
    template = "{}, Company, 1, Primary, 2, Wed, Clerk, wife, Group-K, Female, 0, 0, 40, Isles,\t{} "
    ages = ("-1", "65", "9" * 18, "9" * 19, "+4", "4.0", "٣", "4\n", "?", "")
    lines = [template.format(age, ">50K") for age in ages]
    lines += [
        template.format(30, ">50K."),
        template.format(30, "?"),
        template.format(30, ">50K,"),
        " \t",
        ",",
    ]
    yield from (dict(dataset="train", line_no=2, raw_line=line) for line in lines)
    yield dict(dataset="test", line_no=1, raw_line=template.format(30, ">50K"))


def _comment_edge_cases():
    texts = (
        "",
        "a b c",
        "Café café café CAFE",
        "x_1 42 don't \U0001f642 山川",
        "ho " * 3000,
    )
    yield from (dict(comment_text=text, toxicity=0.7) for text in texts)
    yield dict(comment_text="unrated only café", toxicity=math.nan)


def _glossary_edge_cases():
    yield from (dict(word=word) for word in (" Café ", "two words", "x", "never_used"))


def _image_edge_cases():
    blank_image = dict(height=28, width=28, channels=1, pixels=[0] * 784)
    yield dict(
        blank_image, file_path="digits/train/3/holed.raw", pixels=[0] * 783 + [None]
    )
    yield dict(
        blank_image, file_path="digits/train/3/bright.raw", pixels=[0] * 783 + [256]
    )
    yield dict(blank_image, file_path="digits/test/3/white.raw", pixels=[255] * 784)
    yield dict(blank_image, file_path="digits/train/10/unknown.raw")
    yield dict(blank_image, file_path="digits/train/3/too/deep.raw")
    yield dict(blank_image, file_path="pets/spare/cat/with space.raw")
    tiny_image = dict(height=1, width=1, channels=1, pixels=[200])
    yield dict(tiny_image, file_path="vehicles/train/car/dot.raw")
    yield dict(
        tiny_image,
        file_path="vehicles/valid/car/strip.raw",
        width=3,
        pixels=[0, 9, 250],
    )
    yield dict(tiny_image, file_path="vehicles/train/car/none.raw", height=0, pixels=[])
    yield dict(
        tiny_image,
        file_path="vehicles/train/car/vast.raw",
        height=2**31 - 1,
        width=2**31 - 1,
    )


_EDGE_CASE_GENERATORS = {
    "store_sales": _sales_edge_cases,
    "forecast_requests": _request_edge_cases,
    "holiday_events": _holiday_edge_cases,
    "flu_weeks": _flu_edge_cases,
    "houses": _house_edge_cases,
    "taxi_rides": _ride_edge_cases,
    "credit_applications": _application_edge_cases,
    "hotel_bookings": _booking_edge_cases,
    "wine_samples": _wine_edge_cases,
    "census_lines": _census_edge_cases,
    "forum_comments": _comment_edge_cases,
    "image_files": _image_edge_cases,
    "identity_terms": _glossary_edge_cases,
}
