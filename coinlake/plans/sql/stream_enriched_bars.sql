{{refresh_price_mart}}
