"""Event planning: agendas, booking conflicts, audience overlap, rebooking and timetabling."""
