"""Jobs that train models and keep the model store up to date."""
