"""Names and constant values of the columns the library adds to tables."""

ID = "id"
UPDATE_TIMESTAMP = "update_timestamp_utc"

SPLIT = "split"
TRAIN = "train"
TEST = "test"

MARGIN = "margin"
PROBABILITY = "positive_diagnosis_probability"
PREDICTION = "prediction"
INTERCEPT = "intercept"

CHANGE_TYPE = "_change_type"
WRITE_BATCH = "write_batch"

RESERVED = frozenset(
    {
        ID,
        UPDATE_TIMESTAMP,
        SPLIT,
        MARGIN,
        PROBABILITY,
        PREDICTION,
        INTERCEPT,
        CHANGE_TYPE,
        WRITE_BATCH,
    }
)
