"""Models trained on the data lake to impute missing values and detect data quality issues."""
