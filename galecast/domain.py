"""Keys and default values shared by all jobs.

Wind speeds are in m/s, pressures in hPa, distances in km and positions in degrees. Timestamps are timezone-naive UTC.
"""

# A run is identified by its basetime and a storm by its sid within a run. A member is one forecast of a storm.
STORM_KEY = ["basetime", "sid"]
MEMBER_KEY = [*STORM_KEY, "is_ensemble", "ensemble_no"]
MEMBER_ATTRIBUTES = [
    *STORM_KEY,
    "storm_name",
    "ensemble_no",
    "is_ensemble",
    "basin",
    "category",
]

# A fix describes the eye at one time: position, central and environmental pressure, and radius of maximum wind.
INTENSITY_FIELDS = ["central_pressure", "env_pressure", "rmw_km"]
FIX_FIELDS = ["valid_time", "lon", "lat", *INTENSITY_FIELDS]

MAX_SID_LENGTH = 3
ENSEMBLE_SIZE = 50
STEP_HOURS = 3
CORRIDOR_DEGREES = 6.0
HEX_RESOLUTION = 6
EARTH_RADIUS_KM = 6371.0

# Warning levels of 34, 50 and 64 knots. Only winds above gale force are stored.
GALE_THRESHOLD = 17.5
WIND_THRESHOLDS = {"gale": GALE_THRESHOLD, "storm": 25.7, "hurricane": 32.9}

WIND_TYPE = 1
IMPACT_TYPE = 2
SERIES_KINDS = ("hazard", "impact")
