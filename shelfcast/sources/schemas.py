"""Names, keys and declared schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_HISTORY = "raw_retail_data"
RAW_EVALUATION = "raw_retail_eval"
DEPARTMENTS = "basket_departments"
AISLES = "basket_aisles"
BASKET_PRODUCTS = "basket_products"
ORDERS = "basket_orders"
PRIOR_LINES = "order_products_prior"
TRAIN_LINES = "order_products_train"
INVENTORY_FORMS = "inventory_submissions"
DECISION_FORMS = "decision_submissions"
ALERT_FORMS = "alert_submissions"
QUESTIONS = "assistant_questions"

# The two raw tables, keyed by the dataset label used in reports.
RAW_DATASETS = {"train": RAW_HISTORY, "eval": RAW_EVALUATION}

STORE_PRODUCT_KEY = ("store_id", "product_id")
DAILY_KEY = (*STORE_PRODUCT_KEY, "dt")
CATEGORY_HIERARCHY = (
    "management_group_id",
    "first_category_id",
    "second_category_id",
    "third_category_id",
)
ENTITY_IDS = ("city_id", "store_id", *CATEGORY_HIERARCHY, "product_id")
WEATHER_COLUMNS = ("precpt", "avg_temperature", "avg_humidity", "avg_wind_level")
CONTEXT_COLUMNS = ("discount", "holiday_flag", "activity_flag", *WEATHER_COLUMNS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DAILY_REPORT_SCHEMA = _build_schema(
    record_id=LongType(),
    **dict.fromkeys(ENTITY_IDS, LongType()),
    dt=DateType(),
    sale_amount=DecimalType(12, 4),
    hours_sale=ArrayType(DoubleType()),
    stock_hour6_22_cnt=IntegerType(),
    hours_stock_status=ArrayType(IntegerType()),
    discount=DecimalType(8, 4),
    holiday_flag=IntegerType(),
    activity_flag=IntegerType(),
    **dict.fromkeys(WEATHER_COLUMNS, DecimalType(10, 4)),
)
_ORDER_LINE_SCHEMA = _build_schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=ShortType(),
    reordered=ShortType(),
)

SCHEMAS = {
    RAW_HISTORY: _DAILY_REPORT_SCHEMA,
    RAW_EVALUATION: _DAILY_REPORT_SCHEMA,
    DEPARTMENTS: _build_schema(department_id=LongType(), department=StringType()),
    AISLES: _build_schema(aisle_id=LongType(), aisle=StringType()),
    BASKET_PRODUCTS: _build_schema(
        product_id=LongType(),
        product_name=StringType(),
        aisle_id=LongType(),
        department_id=LongType(),
    ),
    ORDERS: _build_schema(
        order_id=LongType(),
        user_id=LongType(),
        eval_set=StringType(),
        order_number=IntegerType(),
        order_dow=ShortType(),
        order_hour_of_day=ShortType(),
        days_since_prior_order=DecimalType(6, 1),
    ),
    PRIOR_LINES: _ORDER_LINE_SCHEMA,
    TRAIN_LINES: _ORDER_LINE_SCHEMA,
    INVENTORY_FORMS: _build_schema(
        submission_id=LongType(),
        submitted_at=TimestampType(),
        dt=StringType(),
        store_id=LongType(),
        product_id=LongType(),
        sale_amount=StringType(),
        stock_status=StringType(),
        discount=StringType(),
        holiday_flag=StringType(),
        activity_flag=StringType(),
        notes=StringType(),
        update_existing=BooleanType(),
    ),
    DECISION_FORMS: _build_schema(
        submission_id=LongType(),
        submitted_at=TimestampType(),
        decision_date=DateType(),
        store_id=LongType(),
        product_id=LongType(),
        recommended_qty=DecimalType(10, 2),
        approved_qty=DecimalType(10, 2),
        decision_status=StringType(),
        notes=StringType(),
        decided_by=StringType(),
    ),
    ALERT_FORMS: _build_schema(
        submission_id=LongType(),
        submitted_at=TimestampType(),
        store_id=LongType(),
        product_id=LongType(),
        alert_severity=StringType(),
        action_status=StringType(),
        notes=StringType(),
    ),
    QUESTIONS: _build_schema(
        question_id=LongType(),
        asked_at=TimestampType(),
        question=StringType(),
        store_id=LongType(),
        product_id=LongType(),
    ),
}
