{{live_prices}}
