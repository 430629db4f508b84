"""Marketing reports over bookings and spend.

Unlike the gold tables, these reports deduplicate bookings and use only the latest download of each spend file.
"""
