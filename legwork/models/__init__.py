"""Models trained on bookings: classification, mixtures, forecasting, entity resolution and outlier detection."""
