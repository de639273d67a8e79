"""Column expressions shared by the operators."""

from anemolog.functions.numeric import (
    circular_mean, nan_to_null, normal_cdf, rint_to, safe_ratio, micros_of,
)
from anemolog.functions.units import (
    MPH_PER_MS, compass_point, dew_point_linear, dew_point_magnus, flow_bearing,
    flow_vector, hpa, c_to_f, mph,
)
