"""Jobs that generate forecasts, publish them and derive metrics from them."""
