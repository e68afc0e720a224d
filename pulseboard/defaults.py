"""Default dimension contents: funnel steps, event taxonomy and error types.

The dashboard ships with these lists; deployments may keep their own copies as
tables, and every operator takes the dimension as a DataFrame argument. The
helpers below turn the defaults into DataFrames for callers without tables.
"""

from pyspark.sql import DataFrame, SparkSession

from . import schema
from .sources.literal import rows_df

# Ordering funnel: (step number, event type, display label).
FUNNEL_STEPS = [
    (1, "view_item_list", "Browse menu"),
    (2, "view_item", "View item"),
    (3, "add_to_cart", "Add to cart"),
    (4, "begin_checkout", "Begin checkout"),
    (5, "place_order_tapped", "Place order"),
    (6, "purchase", "Purchase"),
]

# Product categories in display order, with the event types that belong to each.
EVENT_CATEGORIES = [
    ("Discovery", ["browse_menu", "view_item_list", "view_item", "search", "search_results", "search_result_click"]),
    ("Cart", ["add_to_cart", "item_added_to_cart", "remove_from_cart", "cart_item_qty_changed", "item_qty_changed", "view_cart"]),
    ("Checkout", [
        "begin_checkout", "order_type_selected", "order_time_selected", "delivery_address_selected", "delivery_map_opened",
        "payment_method_selected", "new_card_form_opened", "new_card_submitted", "coupon_applied", "coupon_cleared",
        "coupon_selected_from_list", "loyalty_points_applied", "loyalty_suggestion_selected", "loyalty_cleared", "tip_selected",
        "special_instructions_entered", "contact_info_edited", "phone_verification_sent", "phone_verified",
        "discount_item_selected", "place_order_tapped",
    ]),
    ("Order outcome", ["order_placed", "purchase", "checkout_abandoned", "track_order", "view_receipt", "order_again"]),
    ("Engagement", [
        "home_refreshed", "story_clicked", "featured_item_clicked", "article_clicked", "event_clicked", "event_buy_clicked",
        "reward_clicked", "ticket_qr_viewed", "location_selected", "location_directions", "view_notification",
    ]),
    ("Auth", ["sign_up", "login_attempt", "login_success"]),
    ("System", ["session_start", "session_end", "screen_entered", "screen_exited"]),
]

# Category of every type that is neither listed above nor an error.
OTHER_CATEGORY = "Other"
OTHER_CATEGORY_NO = len(EVENT_CATEGORIES) + 1

# Event types shown in the errors panel instead of a category.
ERROR_TYPES = ["app_error", "order_place_failed", "login_failed"]


def taxonomy_rows():
    return [
        (event_type, category, number)
        for number, (category, types) in enumerate(EVENT_CATEGORIES, start=1)
        for event_type in types
    ]


def funnel_steps_df(spark: SparkSession) -> DataFrame:
    return rows_df(spark, FUNNEL_STEPS, schema.FUNNEL_STEPS_SCHEMA)


def taxonomy_df(spark: SparkSession) -> DataFrame:
    return rows_df(spark, taxonomy_rows(), schema.TAXONOMY_SCHEMA)


def error_types_df(spark: SparkSession) -> DataFrame:
    return rows_df(spark, [(t,) for t in ERROR_TYPES], schema.ERROR_TYPES_SCHEMA)
