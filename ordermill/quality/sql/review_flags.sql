SELECT path, so_number, review_flags, NOT accepted AS hard_reject FROM {{flagged_orders}} WHERE valid
