"""Network analyses of wallets and tokens: copy trading, common buyers and communities."""
