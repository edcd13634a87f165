SELECT * FROM ${logged_payments}
