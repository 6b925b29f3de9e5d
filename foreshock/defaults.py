"""Default settings for the monitoring pipeline. Jobs accept each one as a parameter."""

# A response time or per-second mean at or above this many milliseconds violates the SLA.
VIOLATION_LIMIT_MS = 70

# Number of one-second windows the aggregator keeps open: window t closes once t + 5 is seen.
CLOSE_DELAY = 6

# An anomaly score strictly above this raises an alarm.
ALARM_THRESHOLD = 0.85

# An alarm is a true positive if a violation follows within this many records.
LOOKAHEAD = 50

# Load is forecast for each of the next seven records.
FORECAST_STEPS = 7
STEPS = range(1, FORECAST_STEPS + 1)

# Records per series between model checkpoints and between live quality reports, respectively.
CHECKPOINT_INTERVAL = 2185
REPORT_INTERVAL = 60

# Maximum number of requests per client session.
STEP_CAP = 25
