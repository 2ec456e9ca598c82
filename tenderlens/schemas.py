"""Record, flat, cleaned and processed schemas, and their column orders."""

from pyspark.sql import types as T

BID_FIELDS = [
    "bid_id", "category", "buyer", "quantity", "bid_value", "award_date",
    "detail_url", "numeric_id", "title", "uom", "start_date", "end_date",
    "bid_url", "result_url",
]
RESULT_FIELDS = [
    "bid_id", "winner_name", "winner_price", "num_bidders",
    "total_participants", "result_date",
]
RESULT_COUNT_FIELDS = ["num_bidders", "total_participants"]
EVALUATION_FIELDS = [
    "bid_id", "vendor_name", "vendor_rank", "vendor_price", "status_flag", "remarks",
]

BID_TYPE = T.StructType([T.StructField(f, T.StringType()) for f in BID_FIELDS])
RESULT_TYPE = T.StructType(
    [
        T.StructField(f, T.LongType() if f in RESULT_COUNT_FIELDS else T.StringType())
        for f in RESULT_FIELDS
    ]
)
EVALUATION_TYPE = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVALUATION_FIELDS]
)
EVALUATIONS_TYPE = T.ArrayType(EVALUATION_TYPE)

RECORD_TYPE = T.StructType(
    [
        T.StructField("bid", BID_TYPE),
        T.StructField("result", RESULT_TYPE),
        T.StructField("evaluations", EVALUATIONS_TYPE),
    ]
)

# Flat rows: the bid, then the result and the evaluation without their bid_id.
RESULT_FLAT = [f for f in RESULT_FIELDS if f != "bid_id"]
EVALUATION_FLAT = [f for f in EVALUATION_FIELDS if f != "bid_id"]
FLAT_COLUMNS = BID_FIELDS + RESULT_FLAT + EVALUATION_FLAT

PRICE_COLUMNS = ["vendor_price", "winner_price"]
NAME_COLUMNS = ["vendor_name", "winner_name"]
COUNT_COLUMNS = list(RESULT_COUNT_FIELDS)

# Columns whose nulls make a row incomplete: everything but cleaned prices and names.
COMPLETENESS_COLUMNS = [c for c in FLAT_COLUMNS if c not in PRICE_COLUMNS + NAME_COLUMNS]

CLEANED_COLUMNS = FLAT_COLUMNS + ["is_complete", "is_duplicate"]
ANOMALY_FLAGS = [
    "anomaly_winner_not_lowest", "anomaly_single_bidder", "anomaly_large_gap",
]
PROCESSED_COLUMNS = CLEANED_COLUMNS + ANOMALY_FLAGS + ["anomaly_count"]


def _flat_type(column: str, cleaned: bool) -> T.DataType:
    if column in COUNT_COLUMNS:
        return T.LongType()
    if cleaned and column in PRICE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


def processed_schema(key_columns=(("rec_seq", T.LongType()), ("pos", T.IntegerType()))):
    """Schema of processed rows, led by the given key columns."""
    fields = [T.StructField(name, dtype) for name, dtype in key_columns]
    for c in PROCESSED_COLUMNS:
        if c in FLAT_COLUMNS:
            fields.append(T.StructField(c, _flat_type(c, cleaned=True)))
        elif c == "anomaly_count":
            fields.append(T.StructField(c, T.LongType()))
        else:
            fields.append(T.StructField(c, T.BooleanType()))
    return T.StructType(fields)


REPORT_TYPE = T.StructType(
    [
        T.StructField(
            "overview",
            T.StructType(
                [
                    T.StructField("total_bids", T.LongType()),
                    T.StructField("total_rows", T.LongType()),
                    T.StructField("columns", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "competition",
            T.StructType([T.StructField("multi_bidder_percentage", T.DoubleType())]),
        ),
        T.StructField(
            "pricing",
            T.StructType(
                [
                    T.StructField(
                        "l1_l2_gap",
                        T.StructType(
                            [
                                T.StructField(k, T.DoubleType())
                                for k in ("average", "median", "min", "max")
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "vendors",
            T.StructType(
                [
                    T.StructField(
                        "repeat_winners",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("vendor_name", T.StringType()),
                                    T.StructField("win_count", T.LongType()),
                                    T.StructField("bid_ids", T.ArrayType(T.StringType())),
                                ]
                            )
                        ),
                    )
                ]
            ),
        ),
        T.StructField("categories", T.MapType(T.StringType(), T.LongType())),
        T.StructField("anomalies", T.MapType(T.StringType(), T.LongType())),
    ]
)
