"""Parameters of the standard runs of the KPI, event and forecast jobs."""

# KPI backfill: the calendar year, counted in the KPIs' zone.
KPI_START = "2023-01-01"
KPI_END = "2023-12-31"
ZONE = "Europe/Madrid"
# Tenants never counted by the KPI job (exact names).
EXCLUDED_TENANTS = ("DEMO_SANDBOX", "QA_LAB")
# Daily-count KPIs are named prefix + tenant name and owned by this tenant.
KPI_PREFIX = "TM_"
OWNER_TENANT = "CENTRAL_OPS"
# Day of the daily event job.
EVENT_DAY = "2023-02-01"
# Change topic: cut-off of the incremental merge and of the audit snapshot.
CDC_CUTOFF = "2023-07-01 00:00:00"
CHANGE_TOPIC = "lake.catalog.task"
# Forecast: training days, horizon steps (hours), residual threshold, minimum run.
TRAIN_DAYS = 28
HORIZON_HOURS = 336
THRESHOLD = 3.0
MIN_SECONDS = 14_400
