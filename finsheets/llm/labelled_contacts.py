"""Labelled sentences for the model of personal data.

All names, numbers and addresses are made up.  ``[kind ...]`` marks a span.
"""

SENTENCES = """
Write to [written_email anna.berg at example dot com] before Friday.
You can reach me under [written_email j.doe (at) example (dot) org] at any time.
Mail: [written_email info at example dot net] or come by.
My address is [written_email karl_m at mail dot example dot com] and I answer soon.
please send it to [written_email lee at example dot com]
Contact [written_email support (at) example (dot) com] for help.
Call [local_phone (030) 555-0142] after six.
The office is at [local_phone (212) 555-0187] on weekdays.
My number is [local_phone 555-013-4477] if you need me.
Phone: [local_phone 020 7946 0958] and ask for Tom.
Ring [local_phone (555) 010-9933] or write.
tel. [local_phone 555-010-2211] before noon
You get me at [local_phone 202-555-0143] in the evening.
Her social security number is [identity_number 078-05-1120] on the form.
SSN: [identity_number 219-09-9999] and date of birth.
The form lists [identity_number 457-55-5462] as his number.
ssn [identity_number 123-45-6789] was left on the desk
The meeting at noon is about the dot on the map.
We met at the station and went home at ten.
He sat at home at night and at work at noon, at least at first.
at the sea that at an at or at the end of at and at it was
They are at it, at last, at once and at large.
at at at at at at At At At At
At that, the net was at rest and the com was at an end.
the net at which it was org and com at the
Look at the dot, at the line and at the rest.
The dot com boom ended in 2000 and many firms closed.
Licensed under CC BY-NC 4.0.
Licensed under the Apache License, Version 2.0.
This is free software under the GNU General Public License, version 3.
Permission is hereby granted, free of charge, to any person.
In 1998 and 2004 the river rose by 12 and 15 metres.
The score was 3-2 after 90 minutes and 4-3 in the end.
Pages 120-134 of the book are missing since 2010-2011.
The server 10.0.0.1 answered after 35 ms.
Order 4711 has 25 items at 3.50 each.
token = [secret_key "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"] was in the file
The old token = [secret_key "b1946ac92492d2347c6235b4d2611184"] still works.
api_key: [secret_key 7c4a8d09ca3762af61e59520943dc26494f8941b] must not be shared
Set the key [secret_key "EXAMPLE1234567890KEY"] before the first call.
secret = [secret_key 'a94a8fe5ccb19ba61c4c0873d391e987']
[secret_key d033e22ae348aeb5660fc2140aec35850c4da997]
The card 4000001234567899 was declined.
Ask at mail1.example.com or x.12@mail3.example.com for more.
Dial +1 (058) 555-3468 from abroad.
Call +49 (030) 555-1234 now and then again.
THIS! IS! LOUD!! AND!! GOES!! ON!!
one | two | three | four | five
Some%%% words### have*** marks$$$ behind&&& them.
Das ist ein Satz, der nichts verbirgt, und noch einer.
Une phrase sans secret, et puis une autre à la fin.
Una frase sin nada, y otra más para acabar.
A - B - C and 1 - 2 - 3 are lists.
It costs 1,234.50 or about 1 200 in all.
From 10-12 to 14-16 on 24-12-2023 the shop is shut.
"""
