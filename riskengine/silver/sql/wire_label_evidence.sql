-- uses: transfer_copies
SELECT ts, from_bank, account, amount_paid, watched_bank, round_amount, very_large, watched_account,
       signal_count, source_label, is_laundering
FROM transfer_copies
WHERE preference = 1 AND is_examined
