"""Revenue trends: growth, seasonality and spikes."""
