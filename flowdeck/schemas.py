"""Declared schemas of the inputs.

Declaring them avoids an inference pass over the whole input on every run
and pins the one unstable field: a change payload (``Data[].Data``) is read
as raw JSON text whether the producer wrote an object, an array or a string.
"""

from pyspark.sql import types as T

USER_DATA = T.StructType([
    T.StructField("Account", T.LongType()),
    T.StructField("Channel", T.StringType()),
    T.StructField("CreateTime", T.LongType()),
    T.StructField("DeviceNum", T.StringType()),
    T.StructField("Diamond", T.LongType()),
    T.StructField("Gold", T.LongType()),
    T.StructField("Grain", T.LongType()),
    T.StructField("LastVisitIp", T.StringType()),
    T.StructField("Lv", T.LongType()),
    T.StructField("Platform", T.LongType()),
    T.StructField("RoleName", T.StringType()),
    T.StructField("SubChannel", T.StringType()),
    T.StructField("Uid", T.LongType()),
    T.StructField("VipLv", T.LongType()),
])

CHANGE = T.StructType([
    T.StructField("Type", T.StringType()),
    T.StructField("Data", T.StringType()),
])

# One game action as the log shipper writes it (JSON Lines).
USER_FLOW = T.StructType([
    T.StructField("Date", T.StringType()),
    T.StructField("Time", T.LongType()),
    T.StructField("Op", T.StringType()),
    T.StructField("Param", T.StringType()),
    T.StructField("Uid", T.LongType()),
    T.StructField("Types", T.ArrayType(T.StringType())),
    T.StructField("Data", T.ArrayType(CHANGE)),
    T.StructField("UserData", USER_DATA),
])

# The same action once landed, with the file it was delivered in.
USER_FLOW_LANDED = T.StructType(USER_FLOW.fields + [T.StructField("file_name", T.StringType())])

# A message as a topic landing (or the Kafka source) presents it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The twelve location attributes, in dimension column order.
GEO_ATTRIBUTES = ["country", "area", "region", "city", "county", "isp",
                  "country_id", "area_id", "region_id", "city_id", "county_id", "isp_id"]

GEO_DIM = T.StructType([T.StructField(c, T.StringType()) for c in ["ip"] + GEO_ATTRIBUTES])

GEO_ANSWER = T.StructType([
    T.StructField("code", T.IntegerType()),
    T.StructField("data", GEO_DIM),
    T.StructField("asked_at", T.TimestampType()),
])

SAVED_OFFSET = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("fromOffset", T.LongType()),
    T.StructField("untilOffset", T.LongType()),
])

TEXT_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
