"""Column names and schemas of station readings and their source files."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve recorded measures, in the order of the daily CSV header.
MEASURES = [
    "u", "v", "w", "speed_2d", "speed_3d", "azimuth_deg", "elev_deg",
    "press_pa", "temp_c", "hum_rh", "sonic_temp_c", "error_value",
]

# The eleven physical measures (everything except the error flag).
PHYSICAL = MEASURES[:-1]

# Features used by PCA, standardization and lagged forecasting, before the
# two calendar features hour and day.
PCA_BASE = [
    "u", "v", "w", "speed_2d", "azimuth_deg", "elev_deg",
    "press_pa", "temp_c", "hum_rh", "sonic_temp_c",
]
PCA_FEATURES = PCA_BASE + ["hour", "day"]

# Features of the high-wind classifiers.
CLASSIFIER_FEATURES = ["press_pa", "elev_deg", "day", "temp_c", "hum_rh"]
# The measures they and their label come from.
CLASSIFIER_MEASURES = ["press_pa", "elev_deg", "temp_c", "hum_rh", "speed_3d"]

# Header of a daily file, as the station loggers write it.
CSV_HEADER = [
    "tNow", "u_m_s", "v_m_s", "w_m_s", "2dSpeed_m_s", "3DSpeed_m_s",
    "Azimuth_deg", "Elev_deg", "Press_Pa", "Temp_C", "Hum_RH",
    "SonicTemp_C", "Error",
]
CSV_HEADER_LINE = ",".join(CSV_HEADER)

# Name pattern of a daily file.
DAILY_FILE_PATTERN = r"^(\d{4})_(\d{2})_(\d{2})_weather_station_data\.csv$"

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampNTZType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in MEASURES]
)

READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Compass labels: 16-point rose sectors and 8-point compass points.
SECTORS_16 = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]
COMPASS_8 = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
