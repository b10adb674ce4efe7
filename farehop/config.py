"""Fixed search parameters and value lists shared by the jobs.

Every value here is a default; the operators take them as arguments so a
caller can search other homes, hours, markets or carrier lists.
"""

# Home airports searched when a trip names none, in their fixed order.
HOME_AIRPORTS = ("STN", "LTN", "LGW", "LCY", "LHR", "SEN")

# Hours of the day for which outbound schedules are requested (6 to 23).
OUTBOUND_REQUEST_HOURS = tuple(range(6, 24))

# Fare market: country, currency, locale.
FARE_MARKET = ("UK", "GBP", "en-UK")

# Departure hours, inclusive, that make a leg an evening outbound or return leg.
OUTBOUND_PAIR_HOURS = (17, 21)
RETURN_PAIR_HOURS = (16, 22)

# Low-cost carrier names, lower case, matched exactly against the lower-cased
# carrier name (36 distinct names).
LOWCOST_CARRIERS = (
    "aegean airlines", "aer lingus", "air europa", "air italy", "airbaltic",
    "anadolujet", "atlasjet", "blu-express", "blue air", "brussels airlines",
    "condor", "corendon", "easyjet", "eurowings", "flybaboo", "flybe",
    "helvetic", "jet2", "jetairfly", "laudamotion", "loganair", "norwegian",
    "norwegian air shuttle", "onur air", "pegasus", "ryanair", "smartwings",
    "thomas cook airlines", "tui airways", "tuifly", "vueling", "wind-jet",
    "wizz air", "wizz air uk", "wizzair", "wow air",
)

# Carrier allow-list used by the restricted round-trip search (exact names).
DEFAULT_CARRIER_ALLOW_LIST = ("Ryanair", "Wizzair")

# Text layouts of the leg log and of the API responses.
NUMBER_PATTERN = r"^\s*[+-]?(\d+[.]?\d*|[.]\d+)([eE][+-]?\d+)?\s*\z"
LEG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"
FETCH_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TRIP_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\z"

# Request path templates of the schedule and fare APIs.
OUTBOUND_PATH = "/v1/json/from/%s/departing/%d/%d/%d/%d"
INBOUND_PATH = "/v1/json/from/%s/to/%s/departing/%d/%d/%d"
FARE_PATH = "/apiservices/browsequotes/v1.0/%s/%s/%s/%s-sky/%s-sky/%s"

# Great-circle distances use a sphere of this radius.
EARTH_RADIUS_KM = 6371.0
