"""The cleaning stage: deduplicate merchant names and fill missing values in purchases."""
