"""Default dates and seasons, fixed so that results never depend on the system clock."""

from datetime import date

AS_OF = date(2026, 3, 20)
CATCHUP_CUTOFF = date(2026, 3, 5)
FORECAST_START = date(2026, 2, 1)
SEASONS = ("2021-22", "2022-23", "2023-24", "2024-25", "2025-26")
CURRENT_SEASON = SEASONS[-1]
