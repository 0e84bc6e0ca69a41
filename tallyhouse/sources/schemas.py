"""Explicit schemas for the input tables, so that no job depends on schema inference."""

SECTOR_COLUMNS = tuple(f"s{number:02d}" for number in range(1, 21))
CARD_SCORE_COLUMNS = tuple(f"v{number}" for number in range(1, 29))


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} double" for column in columns)


SCHEMAS = {
    # Five small lookup lists in one table: menu, pizza, topping, sector and neighborhood.
    "code_lists": """
        list_name string, code string, entry_name string, price int, toppings string,
        group_code string, group_name string""",
    # One row per unit of a product bought in the shop. Duplicate rows represent separate units.
    "purchases": "customer_id bigint, order_date date, product_id string",
    # One row per member, with their yearly wholesale spend in six product groups.
    "loyalty_members": """
        customer_id bigint, join_date date, channel_code int, region_code int, fresh int,
        milk int, grocery int, frozen int, detergents_paper int, delicassen int""",
    # One row per pizza ordered. Exclusions and extras are comma-separated topping codes, e.g. '4, 1'.
    "customer_orders": """
        order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string,
        order_time timestamp_ntz""",
    # One manually entered row per order assigned to a courier, with the customer's rating.
    "runner_orders": """
        order_id bigint, runner_id bigint, pickup_time string, distance string, duration string,
        cancellation string, score int""",
    # One row per driver and race. Grid is the starting position and podium the finishing position.
    "race_results": """
        series_id bigint, season int, race_round int, circuit_id string, driver string,
        grid int, podium int""",
    # Amounts supplied by one sector of a country to each sector of the economy ``home``.
    "supply_rows": f"""
        home string, sector_code string, sector_name string, country string,
        {_double_columns_ddl(SECTOR_COLUMNS)}""",
    # Raw search result pages from a rental site, with IDs in ingestion order.
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    # Raw web pages of any kind.
    "pages": "page_id bigint, url string, html string",
    # Geocoder responses per postcode: a JSON array of candidates, best match first.
    "geocoder_replies": "reply_id bigint, zipcode string, reply string",
    # Form submissions requesting a rent estimate. Rows with the same ID are exact duplicates.
    "rent_requests": """
        request_id bigint, requested_at timestamp_ntz, property_type string, interior string,
        neighborhood string, room int, area_square_meter int""",
    # One row per house sale. Null usually means the house does not have that feature.
    "houses": """
        house_id bigint, neighborhood string, bldg_type string, lot_frontage double,
        lot_area int, alley string, overall_qual int, year_built int, mas_vnr_type string,
        mas_vnr_area double, exter_qual string, exter_cond string, bsmt_qual string,
        bsmt_cond string, bsmt_exposure string, bsmt_fin_type1 string, bsmt_fin_type2 string,
        total_bsmt_sf int, heating_qc string, electrical string, living_area int,
        kitchen_qual string, fireplace_qu string, garage_type string, garage_yr_blt double,
        garage_finish string, garage_cars int, garage_qual string, garage_cond string,
        pool_qc string, fence string, misc_feature string, year_sold int, sale_price double""",
    # One row per card transaction, with anonymized features and a fraud label if it was reviewed.
    "card_transactions": f"""
        transaction_id bigint, elapsed_s double, {_double_columns_ddl(CARD_SCORE_COLUMNS)}, amount double,
        is_fraud int""",
}
