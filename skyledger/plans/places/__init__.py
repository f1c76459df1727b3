"""City locations, alias resolution and tracking of weather systems across cities."""
