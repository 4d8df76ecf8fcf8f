"""Schemas for all source tables. Timestamps are in local time, without a time zone."""

ORDER_LINE_COLUMNS = """
    order_date date, order_datetime timestamp_ntz, order_number string, client_unique_id string,
    product_name string, order_is_hto boolean, product_price_gross_in_pln decimal(18,2),
    product_qty double, is_glasses int, sku string, product_category string, product_offer string,
    product_conv string, product_package string, product_coat string,
    product_coat_polarize string, product_construction string, product_power string,
    product_near_point string, product_standard string, product_index string,
    order_voucher string, sale_team string, employee_id bigint, sale_person string,
    coupon_code string, prescription_id string
"""

VISIT_COLUMNS = """
    event_id bigint, registration_date string, registration_datetime string,
    exam_datetime string, source string, status_post string, source_cancellation string,
    cancellation_datetime string, pos string, client_id string, client_name string,
    prescription_id bigint, remote_examination boolean
"""

SOURCE_SCHEMAS = {
    "order_lines": f"{ORDER_LINE_COLUMNS}, updated_at timestamp_ntz",
    "visits": f"{VISIT_COLUMNS}, slot_type string, updated_at timestamp_ntz",
    "customer_profiles": """
        unique_id string, age double, sex string, zip string, city string, customer_type string,
        consent_general boolean, consent_medical boolean, consent_marketing_email boolean,
        consent_marketing_sms boolean, consent_marketing_personal boolean, orders string,
        orders_amount decimal(18,2), orders_frequency double, orders_cv double,
        newsletter_subscription_date timestamp_ntz
    """,
    "footfall": """
        team_name string, visit_date date, visit_hour int, counter_id bigint, entries int,
        passing int
    """,
    "phone_orders": """
        order_number string, phone string, sale_team string, revenue string, zip string,
        is_returning string, city string, order_year string, order_month string,
        order_day string, sex string
    """,
    "sheet_rows": "file_name string, sheet string, row_no int, cells array<string>",
    "ad_reports": """
        platform string, report string, report_date date, campaign_id bigint,
        campaign_name string, region_code string, city_code string, age_band string, sex string,
        spend decimal(18,2), cost_micros bigint, impressions bigint, clicks bigint,
        conversions double
    """,
    "search_queries": """
        search_date date, search_query string, device string, clicks bigint, impressions bigint,
        avg_position double
    """,
    "site_traffic": """
        traffic_date date, city string, channel string, landing_page string, sessions bigint
    """,
    "reviews": """
        pos string, author string, stars int, relative_date string, review_text string,
        collected_on date
    """,
    "salons": """
        pos_code string, city string, area string, salon_name string, location_type string,
        opened_date date, closed_date date, relocated_from string, m2 double, m2_sala double,
        lat double, lng double, booking_label string, team_label string
    """,
    "places": """
        place_code string, kind string, parent_code string, area string, lat double, lng double,
        ad_targeted boolean
    """,
}
