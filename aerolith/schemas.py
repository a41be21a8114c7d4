"""Column lists and typed schemas of the airline on-time data model.

Every list below is a fixed part of the data model: the names of the raw
columns as the monthly on-time CSV files carry them, the 25 columns of the
fact table in table order, and the declared reference tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five delay causes, in the order the fact table and every report use.
DELAY_COLUMNS = [
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Fact table `on_time_performance`: the 25 columns in table order.
FACT_COLUMNS = [
    "FlightDate",
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "OriginAirportID",
    "DestAirportID",
    "Operating_Airline",
    "CRSDepTime",
    "DepTime",
    "CRSArrTime",
    "ArrTime",
    "WheelsOff",
    "WheelsOn",
    "Cancelled",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Flights",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Fact columns stored as integers: all but FlightDate, Operating_Airline and Cancelled.
INT_COLUMNS = [
    c for c in FACT_COLUMNS if c not in ("FlightDate", "Operating_Airline", "Cancelled")
]

# Columns blanked on cancelled flights: actual times and the five delays.
MASKED_COLUMNS = ["DepTime", "ArrTime", "ActualElapsedTime", "AirTime", *DELAY_COLUMNS]

# Raw flight line columns, in the order staged lines carry them (without the source file).
RAW_COLUMNS = [
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "FlightDate",
    "Marketing_Airline_Network",
    "Flight_Number_Marketing_Airline",
    "Operating_Airline",
    "Tail_Number",
    "OriginAirportID",
    "Origin",
    "DestAirportID",
    "Dest",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "WheelsOff",
    "WheelsOn",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "Cancelled",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Flights",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

SOURCE_COLUMN = "src_file"

# Exploration table `flight_data`: 17 raw columns kept without cleaning.
EXPLORATION_COLUMNS = [
    "Year",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "FlightDate",
    "Marketing_Airline_Network",
    "Flight_Number_Marketing_Airline",
    "Origin",
    "Dest",
    "DepDelay",
    "ArrDelay",
    "Cancelled",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]


def _fact_type(name: str) -> T.DataType:
    if name == "FlightDate":
        return T.DateType()
    if name == "Operating_Airline":
        return T.StringType()
    if name == "Cancelled":
        return T.BooleanType()
    return T.IntegerType()


FACT_SCHEMA = T.StructType([T.StructField(c, _fact_type(c), True) for c in FACT_COLUMNS])

RAW_SCHEMA = T.StructType(
    [T.StructField(SOURCE_COLUMN, T.StringType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
)

# Declared reference tables. UniqueCarrier keys are text and the airport table
# carries a single AirportStateName column.
WORLD_AREA_CODES_SCHEMA = T.StructType(
    [
        T.StructField("Wac", T.IntegerType()),
        T.StructField("WacSeqID2", T.IntegerType()),
        T.StructField("WacName", T.StringType()),
        T.StructField("CountryName", T.StringType()),
        T.StructField("CountryCode", T.StringType()),
        T.StructField("StateCode", T.StringType()),
        T.StructField("StateName", T.StringType()),
        T.StructField("IsLatest", T.BooleanType()),
    ]
)

MASTER_COORDINATES_SCHEMA = T.StructType(
    [
        T.StructField("AirportID", T.IntegerType()),
        T.StructField("AirportSeqID", T.IntegerType()),
        T.StructField("Airport", T.StringType()),
        T.StructField("AirportName", T.StringType()),
        T.StructField("AirportCityName", T.StringType()),
        T.StructField("AirportCountryName", T.StringType()),
        T.StructField("AirportCountryCodeISO", T.StringType()),
        T.StructField("AirportStateName", T.StringType()),
        T.StructField("AirportStateCode", T.StringType()),
        T.StructField("AirportWac", T.IntegerType()),
        T.StructField("AirportIsLatest", T.BooleanType()),
    ]
)

CARRIER_DECODE_SCHEMA = T.StructType(
    [
        T.StructField("UniqueCarrier", T.StringType()),
        T.StructField("UniqCarrierEntity", T.StringType()),
        T.StructField("UniqueCarrierName", T.StringType()),
        T.StructField("AirlineID", T.IntegerType()),
        T.StructField("Carrier", T.StringType()),
        T.StructField("CarrierEntity", T.StringType()),
        T.StructField("CarrierName", T.StringType()),
        T.StructField("WAC", T.IntegerType()),
    ]
)

T100_CARRIER_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("OriginAirportID", T.IntegerType()),
        T.StructField("DestAirportID", T.IntegerType()),
        T.StructField("UniqueCarrier", T.StringType()),
        T.StructField("Passengers", T.IntegerType()),
        T.StructField("Freight", T.IntegerType()),
        T.StructField("Mail", T.IntegerType()),
        T.StructField("Distance", T.IntegerType()),
    ]
)

DIMENSION_SCHEMAS = {
    "world_area_codes": WORLD_AREA_CODES_SCHEMA,
    "master_coordinates": MASTER_COORDINATES_SCHEMA,
    "carrier_decode": CARRIER_DECODE_SCHEMA,
}
