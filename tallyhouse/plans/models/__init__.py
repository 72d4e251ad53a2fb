"""Models for imputing missing values, nowcasting, forecasting and clustering yearly patterns."""
