"""Models trained on the price and supply history."""
