"""Declared schemas of payloads and tables, as Spark DDL strings.

Payload schemas list only the fields the jobs read; every other key of a
response is ignored. Raw tables keep the four columns staging casts
(actual times and delays) as text, exactly as they were landed.
"""

# One airport end of a flight element, leaves read as text.
FLIGHT_END = "struct<airport: string, iata: string, scheduled: string, actual: string, delay: string>"

# One element of a flight page's ``data`` array.
FLIGHT_ELEMENT = (
    "struct<flight_date: string, flight_status: string, "
    f"departure: {FLIGHT_END}, arrival: {FLIGHT_END}, "
    "airline: struct<name: string, icao: string>, flight: struct<number: string>>"
)

# A flight page: the body of one flight-API response.
FLIGHT_PAYLOAD = f"struct<data: array<{FLIGHT_ELEMENT}>>"

# A weather response body: current snapshot plus the hourly forecast.
WEATHER_PAYLOAD = (
    "struct<current_weather: struct<temperature: double, windspeed: double, weathercode: bigint>, "
    "hourly: struct<precipitation: array<double>>>"
)

# A landed API response, one row per call.
FLIGHT_RESPONSES = (
    "object_name string, batch_id string, fetched_at timestamp, status int, body string"
)
WEATHER_RESPONSES = (
    "object_name string, batch_id string, fetched_at timestamp, airport_iata string, "
    "status int, body string"
)

FLIGHTS_RAW = (
    "flight_date date, flight_status string, "
    "departure_airport string, departure_iata string, departure_scheduled timestamp, "
    "departure_actual string, departure_delay string, "
    "arrival_airport string, arrival_iata string, arrival_scheduled timestamp, "
    "arrival_actual string, arrival_delay string, "
    "airline_name string, airline_icao string, flight_number string, "
    "ingestion_timestamp timestamp"
)
FLIGHTS_RAW_COLUMNS = [f.strip().split(" ")[0] for f in FLIGHTS_RAW.split(",")]

WEATHER_RAW = (
    "timestamp timestamp, airport_iata string, temperature double, wind_speed double, "
    "precipitation double, weathercode bigint"
)
WEATHER_RAW_COLUMNS = [f.strip().split(" ")[0] for f in WEATHER_RAW.split(",")]

# Landed flight rows: the raw columns plus their place in the page.
LANDED_FLIGHTS = f"batch_id string, position int, {FLIGHTS_RAW}"

# Landed weather rows: the raw columns plus the response they came from.
LANDED_WEATHER = f"object_name string, batch_id string, {WEATHER_RAW}"

# Weather responses set aside, with why.
WEATHER_REJECTS = (
    "object_name string, batch_id string, airport_iata string, fetched_at timestamp, "
    "status int, reason string"
)

# Stored models: daily weather, and flights with the weather at both ends.
DAILY_WEATHER = "airport_iata string, weather_date date, precipitation double, wind_speed double, temperature double"
FLIGHTS_INTER = (
    "flight_number string, flight_status string, flight_date date, airline_icao string, airline_name string, "
    "departure_scheduled timestamp, departure_actual timestamp, departure_delay double, departure_iata string, "
    "departure_airport string, arrival_scheduled timestamp, arrival_actual timestamp, arrival_delay double, "
    "arrival_iata string, arrival_airport string, departure_precipitation double, departure_airport_iata string, "
    "departure_wind_speed double, departure_temperature double, arrival_precipitation double, "
    "arrival_airport_iata string, arrival_wind_speed double, arrival_temperature double"
)

# The flight key: one flight seen across polls.
FLIGHT_KEY = ["airline_icao", "flight_number", "flight_date", "departure_iata"]
