"""Input schemas and the column names shared by all pipeline stages."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMER_ID = "customer_id"
TRANSACTION_ID = "transaction_id"
TRANSACTION_TIME = "transaction_start_time"
LABEL = "is_high_risk"
MONEY_COLUMNS = ("amount", "txn_value")


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS_SCHEMA = _struct(
    transaction_id=StringType(),
    batch_id=StringType(),
    account_id=StringType(),
    subscription_id=StringType(),
    customer_id=StringType(),
    currency_code=StringType(),
    country_code=IntegerType(),
    provider_id=StringType(),
    product_category=StringType(),
    channel_id=StringType(),
    amount=DoubleType(),
    txn_value=DoubleType(),
    transaction_start_time=StringType(),
    pricing_strategy=IntegerType(),
    fraud_result=IntegerType(),
)

FEED_SCHEMA = StructType(
    [
        *_struct(feed_offset=LongType(), delivered_at=TimestampType()),
        *TRANSACTIONS_SCHEMA,
    ]
)

REQUESTS_SCHEMA = _struct(
    request_id=LongType(), received_at=TimestampType(), body=StringType()
)

PARAMS_TYPE = ArrayType(_struct(param=StringType(), setting=StringType()))

TREE_NODE_SCHEMA = _struct(
    tree_no=IntegerType(),
    node_no=IntegerType(),
    feature=StringType(),
    threshold=DoubleType(),
    yes_node=IntegerType(),
    no_node=IntegerType(),
    leaf_value=DoubleType(),
)

MODEL_VERSIONS_SCHEMA = _struct(
    model_id=LongType(),
    model_name=StringType(),
    model_version=IntegerType(),
    model_type=StringType(),
    registered_at=TimestampType(),
    feature_names=ArrayType(StringType()),
    intercept=DoubleType(),
    weights=ArrayType(DoubleType()),
    nodes=ArrayType(TREE_NODE_SCHEMA),
    params=PARAMS_TYPE,
    preprocessor=StringType(),
    centres=ArrayType(ArrayType(DoubleType())),
)
