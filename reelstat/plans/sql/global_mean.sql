-- Mean training rating.
-- uses: splits
SELECT mu, n FROM train_mu
