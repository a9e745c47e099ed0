"""Speed prediction for moving vehicles from location, time, weather and device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import MAX_SPEED_KMH, TICK_KEY
from fleetlake.functions.clock import is_weekend, utc_hour
from fleetlake.functions.columns import clamp
from fleetlake.functions.geo import grid_cell_columns, point_from_columns
from fleetlake.models.effects import OVERALL, Factor, fit_effects, with_effects
from fleetlake.models.features import weather_per_tick
from fleetlake.operators.traffic import get_moving_readings

OUTPUT = "predicted_speed"

# Rush hours and snow affect speed multiplicatively, so the model is additive in log space. The offset
# keeps near-zero speeds from dominating the fit.
_OFFSET_KMH = 20


def _build_factors() -> list[Factor]:
    time_keys = [utc_hour(), is_weekend()]
    return [
        OVERALL,
        Factor("road", grid_cell_columns(point_from_columns(), 0.016), caution=2),
        Factor("hour", time_keys, caution=20),
        Factor("weather", ["condition"], caution=20),
        Factor("spot", grid_cell_columns(point_from_columns(), 0.004), caution=2),
        Factor("device", ["deviceId"], caution=30),
    ]


def examples(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the distinct readings of moving vehicles, joined to each tick's weather condition where available."""
    return get_moving_readings(vehicle).join(
        weather_per_tick(weather).select(*TICK_KEY, "condition"), list(TICK_KEY), "left"
    )


def fit(train_df: DataFrame, folder: str) -> None:
    """Fit and save the effects of location, hour, weather and device on speed."""
    fit_effects(train_df, F.log(F.col("speed") + _OFFSET_KMH), _build_factors(), folder)


def score(readings: DataFrame, folder: str) -> DataFrame:
    """Add each reading's ``predicted_speed``."""
    scored = with_effects(readings, OUTPUT, _build_factors(), folder)
    return scored.withColumn(
        OUTPUT, clamp(F.exp(OUTPUT) - _OFFSET_KMH, 0, MAX_SPEED_KMH)
    )
