"""Raw shop logs and the cleaned facts derived from them."""
