"""Default job parameters."""

COUNTRY = "GT"
YEAR = 2021
BATCH_SIZE = 50
DATE_FORMAT = "M/d/yyyy"

# Inclusive range of department codes. All departments except the capital form the interior region.
DEPARTMENT_CODES = (1, 22)
CAPITAL_CODE = 1
