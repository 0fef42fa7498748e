"""The nine standard reports: their metrics, their output layouts and the job that writes them."""
