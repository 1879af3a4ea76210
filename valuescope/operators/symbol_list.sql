SELECT code, name, exchange, type FROM listings
