-- The six add-ons.
online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies
