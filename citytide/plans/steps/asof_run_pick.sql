{{newest_event}}
