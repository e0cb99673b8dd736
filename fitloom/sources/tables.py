"""Schemas and readers for the input tables of the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "store_sales": """
        id bigint, sale_date date, store_nbr bigint, family string, sales float,
        onpromotion bigint, loaded_at timestamp_ntz""",
    "forecast_requests": """
        id bigint, sale_date date, store_nbr bigint, family string, onpromotion bigint""",
    "holiday_events": """
        holiday_date date, holiday_type string, locale string, locale_name string,
        description string, transferred boolean""",
    "flu_weeks": """
        region_id bigint, week_start date, flu_visits bigint, q_contagious bigint, q_cough bigint,
        q_fever bigint, q_strain bigint, q_treatment bigint, q_sick bigint, q_pharmacy bigint,
        q_duration bigint""",
    "houses": """
        house_id bigint, dataset string, lot_area bigint, year_built bigint, first_flr_sf bigint,
        second_flr_sf bigint, full_bath bigint, bedrooms bigint, rooms bigint,
        overall_grade bigint, lot_frontage double, garage_year double, basement_sf double,
        latitude double, longitude double, median_income double, population double,
        total_rooms double, neighborhood string, builder string, zoning string,
        house_style string, roof string, exterior string, kitchen_grade string,
        garage_type string, sale_price double""",
    "taxi_rides": """
        ride_id bigint, pickup_longitude double, pickup_latitude double, dropoff_longitude double,
        dropoff_latitude double, passenger_count bigint, fare_amount double""",
    "credit_applications": """
        application_id bigint, applied_at timestamp_ntz, applicant_group bigint, children bigint,
        income bigint, owns_car bigint, owns_home bigint, years_employed bigint,
        open_loans bigint, bureau_score double, approved bigint""",
    "hotel_bookings": """
        booking_id bigint, lead_time bigint, arrival_date_week_number bigint,
        arrival_date_day_of_month bigint, stays_in_weekend_nights bigint,
        stays_in_week_nights bigint, adults bigint, children bigint, babies bigint,
        is_repeated_guest bigint, previous_cancellations bigint,
        previous_bookings_not_canceled bigint, required_car_parking_spaces bigint,
        total_of_special_requests bigint, adr double, hotel string, arrival_date_month string,
        meal string, market_segment string, distribution_channel string,
        reserved_room_type string, deposit_type string, customer_type string,
        is_canceled bigint""",
    "wine_samples": """
        sample_id bigint, winery string, wine_style string, fixed_acidity double,
        volatile_acidity double, citric_acid double, residual_sugar double, chlorides double,
        free_sulfur_dioxide double, total_sulfur_dioxide double, density double, ph double,
        sulphates double, alcohol double, expected_quality bigint, quality bigint""",
    "census_lines": """
        line_id bigint, dataset string, file_name string, line_no bigint, raw_line string""",
    "forum_comments": """
        comment_id bigint, posted_at timestamp_ntz, comment_text string, toxicity double""",
    "image_files": """
        image_id bigint, file_path string, height int, width int, channels int,
        pixels array<smallint>""",
    "base_filters": "filter_id bigint, layer int, bias float, kernel array<float>",
    "identity_terms": "term_id bigint, word string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so that it can be validated."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
