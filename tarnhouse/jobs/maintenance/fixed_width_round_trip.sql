SELECT journal_line_id, journal_id, entered_dr, entered_cr, accounted_dr, accounted_cr FROM ledger_lines
