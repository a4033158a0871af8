"""Jobs that build daily and weekly report records. Delivery is handled by a separate mailer."""
